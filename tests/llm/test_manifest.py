"""Merkle manifests against a plain construction of the same trees."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest

from starforge.llm.manifest import manifest, proof_digest

FIELDS = ["doc_id", "lang", "text"]


def _hash(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def _fold(nodes: list[str], arity: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top of a tree and each leaf's siblings per level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    members = [[k] for k in range(len(nodes))]
    while len(nodes) > 1:
        runs = [nodes[k : k + arity] for k in range(0, len(nodes), arity)]
        for k, leaves in enumerate(members):
            run, slot = runs[k // arity], k % arity
            for leaf in leaves:
                paths[leaf].append(("".join(run[:slot]), "".join(run[slot + 1 :])))
        members = [sum(members[k : k + arity], []) for k in range(0, len(members), arity)]
        nodes = [_hash(*run) for run in runs]
    return nodes[0], paths


def _expected(rows: list[tuple], arity: int) -> list[tuple]:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, _leaf(r[:3]))):
        groups.setdefault(row[1], []).append(row)
    langs = sorted(groups, key=lambda v: (v is not None, (v or "").encode()))
    subtrees = {lang: _fold([_leaf(r[:3]) for r in groups[lang]], arity) for lang in langs}
    root, upper = _fold([subtrees[lang][0] for lang in langs], arity)
    out = []
    for lang, shared in zip(langs, upper):
        subroot, paths = subtrees[lang]
        for row, path in zip(groups[lang], paths):
            node = _leaf((row[0], row[1], row[3]))
            for left, right in path + shared:
                node = _hash(left, node, right)
            proof = _hash(*(left + right for left, right in path + shared))
            out.append((row[0], _leaf(row[:3]), subroot, root, proof, node, node == root))
    return out


@pytest.mark.parametrize("arity", [2, 3])
def test_manifest_equals_plain_trees(spark, arity):
    rng = random.Random(4)
    rows = [(k, rng.choice(["en", "en", "en", "de", "é", "z", None]), rng.choice(["", None, "ü", "x" * 50]), "") for k in range(200)]
    rows += [(500, "lone", "a", ""), (None, "en", "no id", ""), (7, "en", "same id", ""), (8, "en", "twice", ""), (8, "en", "twice", "")]
    # Every fifth text is altered on its way, on purpose.
    rows = [(k, lang, text, "altered" if n % 5 == 0 else text) for n, (k, lang, text, _) in enumerate(rows)]
    rows[-1] = rows[-2]
    docs = spark.createDataFrame(rows, "doc_id bigint, lang string, text string, tree string")
    found = manifest(docs, FIELDS, "lang", "doc_id", received={"text": "tree"}, arity=arity)
    got = found.select("doc_id", "leaf", "subroot", "root", proof_digest(found.path), "folded_root", "verified").collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, got), key=key) == sorted(_expected(rows, arity), key=key)


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, None, "only")], "doc_id bigint, lang string, text string")
    only = manifest(docs, FIELDS, "lang", "doc_id").first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.verified and only.path == []
    assert manifest(docs.limit(0), FIELDS, "lang", "doc_id").count() == 0
