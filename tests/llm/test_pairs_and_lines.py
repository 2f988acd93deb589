"""SimHash groups, repeated lines, mixing and top-k search against plain computations."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from starforge.llm import line_dedup, mixing, simhash, top_inner_products

DOCUMENTS = "doc_id bigint, text string, source string, fingerprint string, start int"


def _slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _texts() -> list[str | None]:
    rng = random.Random(3)
    words = [f"w{k}" for k in range(300)]
    texts: list[str | None] = [None, "", "  \n", "one", "One two", "Ä B c D"]
    for _ in range(40):
        base = [rng.choice(words) for _ in range(200)]
        for _ in range(rng.randrange(1, 6)):
            base[rng.randrange(200)] = "changed"
            texts.append(" ".join(base))
    return [*texts, texts[-1], texts[10]]


def test_groups_match_all_pairs(spark):
    texts = _texts()
    prints = [_slow_fingerprint(t) for t in texts]
    smallest = list(range(len(texts)))
    for _ in texts:
        smallest = [min(smallest[j] for j, q in enumerate(prints) if (p ^ q).bit_count() <= 2) for p in prints]
    docs = spark.createDataFrame([(k, t, "s", "other", 1) for k, t in enumerate(texts)], DOCUMENTS)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {k: (f"{p:016x}", s) for k, (p, s) in enumerate(zip(prints, smallest))}
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_crowded_shards_are_cut_without_losing_links(spark):
    rng = random.Random(5)
    values = {0}
    while len(values) < 300:  # a chain of neighbours, two bits apart at most
        values.add(rng.choice(sorted(values)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)))
    values = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    distinct = spark.createDataFrame(list(enumerate(values)), "first_id bigint, fingerprint bigint")
    from starforge.llm.components import smallest_reachable

    links = simhash.near_links(distinct, radius=2, shard_limit=5)
    assert {r.smallest for r in smallest_reachable(links).collect()} == {0}
    assert smallest_reachable(links).count() == len(values) - 1


def test_later_copies_of_short_texts_go(spark):
    rows = [(1, "one line"), (2, " one line\n"), (3, "one line\n\ntwo"), (4, "one line\ntwo"), (5, "two"), (6, "one line\ntwo\nthree"), (7, "\n")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {k: (text, 0) for k, text in rows} | {2: ("", 1), 4: ("", 2)}


def test_later_copies_of_three_lines_go(spark):
    rows = [
        (1, "a\nb\nc\nd\nx"), (2, "new\na\n b \nc\nd\nend"), (3, "a\nb"), (4, "a\n\nb\nc\nd\nx"), (5, None), (6, ""), (7, "p\nq\nr\np\nq\nr"),
    ]
    docs = spark.createDataFrame([(k, t, "s", "f", 0) for k, t in rows], DOCUMENTS)
    got = {r.doc_id: (r.text, r.removed_lines) for r in line_dedup.without_repeated_lines(docs).collect()}
    assert got == {
        1: ("a\nb\nc\nd\nx", 0), 2: ("new\nend", 4), 3: ("a\nb", 0), 4: ("", 5), 5: (None, 0), 6: ("", 0), 7: ("p\nq\nr", 3),
    }
    assert line_dedup.without_repeated_lines(docs.limit(0)).count() == 0
    assert line_dedup.without_repeated_lines(docs).columns == docs.columns + ["removed_lines"]


def test_texts_under_one_id_are_compared_apart(spark):
    rows = [(1, "a\nb\nc"), (1, "p\nq\nr"), (2, "a\nb\nc\nd"), (2, "a\nb\nc\nd"), (3, "p\nq\nr\ns"), (4, "u\nv\nw"), (4, "u\nv\nw")]
    docs = spark.createDataFrame([(k, t, 7, True) for k, t in rows], "doc_id bigint, text string, covered int, emptied boolean")
    got = line_dedup.without_repeated_lines(docs)
    assert got.columns == [*docs.columns, "removed_lines"] and got.where("covered = 7 and emptied").count() == len(rows)
    assert sorted((r.doc_id, r.text) for r in got.collect()) == [
        (1, "a\nb\nc"), (1, "p\nq\nr"), (2, "d"), (2, "d"), (3, "s"), (4, "u\nv\nw"), (4, "u\nv\nw"),
    ]
    assert line_dedup.without_repeated_lines(docs.union(docs.selectExpr("9", "'p\nq\nr'", "7", "true")), keep_emptied=False).where("doc_id = 9").count() == 0


def test_time_grows_with_lines_not_with_their_square(spark):
    def seconds(lines: int) -> float:
        text = "\n".join(f"line {k}" for k in range(lines))
        docs = spark.createDataFrame([(k, text + f"\nown {k}") for k in range(4)], "doc_id bigint, text string")
        began = time.monotonic()
        assert corpus_pipeline.drop_repeated_lines(spark, docs.selectExpr("*", "'en' lang", "'s' source", "0L n_chars"), "").count() == 4
        return time.monotonic() - began

    seconds(100)
    assert seconds(32_000) < 4 * seconds(4000) + 20  # 64 times as long if every line meant a look at all


def test_pipeline_keeps_one_row_of_a_group(spark):
    text = " ".join(f"w{k}" for k in range(50))
    rows = [(1, text), (1, text), (2, text), (3, "something else"), (3, text)]
    docs = spark.createDataFrame([(k, t, "en", "s", len(t)) for k, t in rows], "doc_id bigint, text string, lang string, source string, n_chars bigint")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(1, text), (3, "something else")]


def test_targets_share_all_words_below_three_times_the_size():
    assert mixing.target_sizes([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    targets = mixing.target_sizes([10, 1000, 0, 500], [5, 2, 9, 1])
    assert targets[0] == 30 and targets[2] == 0 and sum(targets) == pytest.approx(1510)
    assert targets[1] / targets[3] == pytest.approx(2)


def test_mix_takes_what_the_targets_say(spark):
    rng = random.Random(9)
    rows = [(k, "w " * rng.randrange(60), rng.choice(["a", "b", "c", None]), "f", 0) for k in range(400)]
    rows += [(1000, None, "a", "f", 0), (1001, "", "e", "f", 0), (1002, "one long tail " * 500, "tiny", "f", 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    got = mixing.taken_words(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    assert all(r.taken <= 3 * r.size for r in got)
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=1)
        assert sum(r.size for r in own) == own[0].source_size
    assert sorted(got) == sorted(mixing.taken_words(docs.repartition(7)).collect())
    assert mixing.taken_words(docs.limit(0)).count() == 0


def test_equal_rows_are_mixed_apart(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x"), (1, "a b c d", "x"), (1, "e f", "x"), (2, "g " * 30, "y")], "doc_id bigint, text string, source string")
    got = mixing.taken_words(docs).collect()
    assert len(got) == 4 and all(r.taken <= 3 * r.size for r in got)


def test_repeated_queries_are_each_answered(spark):
    vectors = spark.createDataFrame([(k, [float(k)]) for k in range(1, 9)] + [(8, [-1.0])], "vec_id bigint, embedding array<double>")
    got = top_inner_products.top_matches(vectors, vectors.where("vec_id = 8"), k=2).collect()
    assert sorted((r.rank, r.vec_id, r.score) for r in got) == [(1, 1, -4096), (1, 7, 7 * 8 * 4096), (2, 2, -8192), (2, 6, 6 * 8 * 4096)]


def test_slots_alternate_by_weight():
    schedule = mixing.slot_schedule([5.0, 0.0, 2.0, 1e-9], slots=700)
    counts = schedule["place"].value_counts().to_dict()
    assert abs(counts[0] - 500) <= 3 and abs(counts[2] - 200) <= 3 and counts[3] == 1 and 1 not in counts
    first = schedule["place"][:70]
    assert abs((first == 0).sum() - 50) <= 2


@pytest.mark.parametrize("scale", [1.0, 1e12])
def test_top_matches_equal_full_ranking(spark, scale):
    rng = np.random.default_rng(1)
    vectors = [(k, (rng.integers(-3, 4, 5) * scale / 4).tolist()) for k in range(120)]
    vectors += [(200, None), (205, [1.0, None]), (206, [float("nan")] * 5), (207, [float("inf")]), (210, [1.0, 2.0])]
    df = spark.createDataFrame(vectors, "vec_id bigint, embedding array<double>").withColumn("score", F.lit("other"))
    whole = {k: [int(np.floor(64 * x)) for x in v] for k, v in vectors if v and all(x is not None and np.isfinite(x) for x in v)}
    expected = []
    for q in (k for k in whole if k % 10 == 0):
        scores = sorted((-min(max(sum(a * b for a, b in zip(whole[q], v)), -(2**63)), 2**63 - 1), k) for k, v in whole.items() if k != q)
        expected += [(q, n + 1, k, -s) for n, (s, k) in enumerate(scores[:7])]
    got = top_inner_products.top_matches(df, df.where("vec_id % 10 = 0"), k=7).collect()
    assert sorted(map(tuple, got)) == sorted(expected)
