"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A fingerprint has 64 bits, each the majority vote of the hashes of a
document's word shingles.  Documents whose fingerprints differ in at most
``radius`` bits are linked, and links join documents into groups.

Finding the links: equal fingerprints are folded first.  Cut the 64 bits into
``radius + 2`` blocks: two fingerprints within the radius agree in at least two
of them, so every pair of blocks names one shard in which such fingerprints
meet.  Each shard is held as a BK-tree (children keyed by their distance to the
parent), and a search follows only the edges that can lead to a match.  A shard
with more than ``shard_limit`` fingerprints is cut again by the bits that its
members don't share.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from itertools import combinations, islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.components import smallest_reachable
from starforge.llm.tables import joined_by_unique, read_table, stored
from starforge.session import ship_code

SEED = 42
ALL_BITS = (1 << 64) - 1
# Shingles whose bits are counted at a time, so that a very long text needs little memory.
SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """The 64-bit SimHash of a text; 0 for a text without words."""
    words = text.lower().split() if text else []  # both treat ASCII only
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(width))))
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, np.int64)
    while hashes := [digest(s, SEED) for s in islice(shingles, SHINGLES_AT_ONCE)]:
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    majority = 2 * ones > len(words) - width + 1
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int = 3, carry: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fingerprint as bigint) and the columns in ``carry`` for every document."""
    ship_code(sys.modules[__name__])

    @F.pandas_udf("bigint")
    def simhash(texts: pd.Series) -> pd.Series:
        found = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(found.view(np.int64))

    return docs.select("doc_id", simhash(F.col("text").cast("binary")).alias("fingerprint"), *carry)


def agreeing_masks(free_bits: int, radius: int) -> list[int]:
    """Masks such that any two values within the radius agree under at least one."""
    at = [k for k in range(64) if free_bits >> k & 1]
    blocks = [sum(1 << k for k in part.tolist()) for part in np.array_split(np.array(at), radius + 2)]
    return [a | b for a, b in combinations(blocks, 2)]


class BKTree:
    """Fingerprints by Hamming distance."""

    def __init__(self) -> None:
        self.values: list[int] = []
        self.children: list[dict[int, int]] = []

    def near(self, value: int, radius: int) -> Iterator[int]:
        """Positions of the values within the radius."""
        open_nodes = [0] if self.values else []
        while open_nodes:
            node = open_nodes.pop()
            distance = (value ^ self.values[node]).bit_count()
            if distance <= radius:
                yield node
            edges = self.children[node]
            open_nodes += [edges[d] for d in range(distance - radius, distance + radius + 1) if d in edges]

    def add(self, value: int) -> None:
        node, new = 0, len(self.values)
        self.values.append(value)
        self.children.append({})
        while new:
            edges = self.children[node]
            distance = (value ^ self.values[node]).bit_count()
            if distance not in edges:
                edges[distance] = new
                break
            node = edges[distance]


def shard_links(ids: list[int], values: list[int], radius: int) -> Iterator[tuple[int, int]]:
    """At most one link per member: from it to the smallest id of its group within the shard."""
    parent = list(range(len(ids)))

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = k = parent[parent[k]]
        return k

    tree = BKTree()
    for k, value in enumerate(values):
        for other in tree.near(value & ALL_BITS, radius):
            a, b = root(k), root(other)
            if a != b:
                low, high = (a, b) if ids[a] < ids[b] else (b, a)
                parent[high] = low
        tree.add(value & ALL_BITS)
    for k, i in enumerate(ids):
        if (r := root(k)) != k:
            yield i, ids[r]


def _whole_shards(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Regroup rows sorted by shard so that no shard is cut by a batch border."""
    held: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        last = (batch["mask"] == batch["mask"].iloc[-1]) & (batch["shared"] == batch["shared"].iloc[-1])
        start = len(batch) - int(last.sum())
        if held and start == 0:
            first = held[-1].iloc[-1]
            if (first["mask"], first["shared"]) == (batch["mask"].iloc[0], batch["shared"].iloc[0]):
                held.append(batch)
                continue
        yield pd.concat([*held, batch.iloc[:start]])
        held = [batch.iloc[start:]]
    if held:
        yield pd.concat(held)


def near_links(distinct: DataFrame, radius: int, shard_limit: int = 4096) -> DataFrame:
    """Links (high, low) between the ids of fingerprints within the radius.

    ``distinct`` has one row (first_id, fingerprint) per fingerprint.  The links
    connect all fingerprints that are connected by pairs within the radius, but
    don't list every such pair.
    """
    ship_code(sys.modules[__name__])
    masks = agreeing_masks(ALL_BITS, radius)
    finer = [[m | n for n in agreeing_masks(ALL_BITS & ~m, radius)] for m in masks]

    def shards(choices: list[int], start: int) -> F.Column:
        signed = [m - (1 << 64) if m >> 63 else m for m in choices]
        return F.array(*(
            F.struct(F.lit(start + k).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("shared"))
            for k, m in enumerate(signed)
        ))

    placed = distinct.select("first_id", "fingerprint", F.inline(shards(masks, 0)))
    sizes = placed.groupBy("mask", "shared").agg(F.count("*").alias("members")).where("members > 1")
    cut = F.array(F.struct("mask", "shared"))
    for k, choices in enumerate(finer):
        cut = F.when((F.col("members") > shard_limit) & (F.col("mask") == k), shards(choices, len(masks) * (k + 1))).otherwise(cut)
    members = placed.join(sizes, ["mask", "shared"]).select("first_id", "fingerprint", F.inline(cut))

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_shards(batches):
            mask, shared = rows["mask"].to_numpy(), rows["shared"].to_numpy()
            ids, values = rows["first_id"].tolist(), rows["fingerprint"].tolist()
            edges = np.flatnonzero((mask[1:] != mask[:-1]) | (shared[1:] != shared[:-1])) + 1
            bounds = [0, *edges.tolist(), len(rows)]
            found = [x for a, b in zip(bounds, bounds[1:]) if b - a > 1 for x in shard_links(ids[a:b], values[a:b], radius)]
            yield pd.DataFrame(found, columns=["high", "low"], dtype="int64")

    return members.repartition("mask", "shared").sortWithinPartitions("mask", "shared").mapInPandas(link, "high bigint, low bigint")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 2, carry: tuple[str, ...] = ()) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Returns doc_id, fingerprint (16 hexadecimal digits) and component_id, the
    smallest doc_id of the group.  Null, empty and blank texts have fingerprint
    zero and so form one group, with any text whose fingerprint is within the
    radius of zero.  Texts shorter than a shingle count as one shingle.  Rows
    that repeat a doc_id are returned as often as they occur.  An empty table
    gives an empty result; of the other columns of ``docs`` those in ``carry`` follow.
    """
    prints = stored(with_fingerprints(docs, shingle_words, carry), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("found")), "distinct-fingerprints")
    smallest = smallest_reachable(near_links(distinct, radius))
    groups = distinct.join(smallest, F.col("first_id") == F.col("node"), "left").select(
        F.col("fingerprint").alias("bits"), F.coalesce("smallest", "first_id").alias("component_id"), "found"
    )
    marked = prints.select("doc_id", F.col("fingerprint").alias("bits"), *carry)
    return joined_by_unique(marked, stored(groups, "fingerprint-groups"), ["bits"], "found").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id", *carry
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by three-word shingles and two bits."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
