"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots.  Slot k takes the source into whose share of [0, 1)
the k-th golden-ratio point falls, so that every stretch of the mix is close to
the target weights.  A source's slots, ranked, read its documents in a shuffled
order, end to end and again from the start where the target exceeds what the
source has; each slot reads an equal number of its words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.tables import WORD, read_table, stored

# Points k * GOLDEN mod 1 fill [0, 1) evenly, however many are taken.
GOLDEN = (5**0.5 - 1) / 2
# Slots of a mix: how finely its sources alternate.  With more data each slot reads more.
SLOTS = 1 << 16
# Sources are few by nature; their sizes are brought together to set the targets.
MAX_SOURCES = 20_000
WEIGHTS = (5.0, 2.0, 1.0)
MAX_PASSES = 3


class Source(NamedTuple):
    source: str | None
    source_size: int
    target: float


def target_sizes(sizes: list[int], weights: list[float], max_passes: int = MAX_PASSES) -> list[float]:
    """Share the sum of ``sizes`` by weight; none gets over ``max_passes`` times
    its own size, and what is cut off is shared again among the others."""
    targets = [0.0] * len(sizes)
    rest = [k for k, size in enumerate(sizes) if size]
    left = sum(sizes)
    while rest:
        total = sum(weights[k] for k in rest)
        full = {k for k in rest if left * weights[k] > max_passes * sizes[k] * total}
        for k in full or rest:
            targets[k] = float(max_passes * sizes[k]) if full else left * weights[k] / total
        left -= sum(max_passes * sizes[k] for k in full)
        rest = [k for k in rest if k not in full] if full else []
    return targets


def with_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with ``size``, the number of words; a null text has none."""
    return docs.withColumn("size", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("bigint"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> list[Source]:
    """The sources by code point, null last, with the words they have and shall give.

    They take the weights in turn.
    """
    rows = sizes.groupBy("source").agg(F.sum("size").alias("size")).limit(MAX_SOURCES + 1).collect()
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"more than {MAX_SOURCES} sources")
    rows.sort(key=lambda r: (r.source is None, r.source or ""))
    targets = target_sizes([r.size for r in rows], [weights[k % len(weights)] for k in range(len(rows))])
    return [Source(r.source, r.size, t) for r, t in zip(rows, targets)]


def slot_schedule(targets: list[float], slots: int = SLOTS) -> pd.DataFrame:
    """(slot, place, rank): the source, by its place in ``targets``, that each
    slot takes, and the slot's rank among that source's slots.

    A source whose share is too small for any point gets one slot at the end.
    """
    upto = np.cumsum(targets)
    if not len(upto) or not upto[-1]:
        return pd.DataFrame({"slot": [], "place": [], "rank": []}, dtype="int64")
    points = np.arange(slots) * GOLDEN % 1.0
    place = np.searchsorted(upto, points * upto[-1], side="right")
    missed = np.setdiff1d(np.flatnonzero(targets), place)
    schedule = pd.DataFrame({"place": np.concatenate([place, missed]).astype("int64")})
    schedule["slot"] = np.arange(len(schedule))
    schedule["rank"] = schedule.groupby("place").cumcount()
    return schedule[["slot", "place", "rank"]]


def _on_word_axis(docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` with ``start``: where each document begins when those of its
    source lie end to end in a shuffled order.

    A source of n documents is cut into about sqrt(n) buckets, so that neither the
    sums within buckets nor those over buckets meet in one large task.
    """
    keyed = docs.withColumn("order", F.xxhash64("doc_id", F.lit(seed))).withColumn("bucket", F.pmod("order", "buckets"))
    totals = keyed.groupBy("place", "bucket").agg(F.sum("size").alias("total"))
    earlier = Window.partitionBy("place").orderBy("bucket")
    before = totals.select("place", "bucket", (F.sum("total").over(earlier) - F.col("total")).alias("before"))
    inside = Window.partitionBy("place", "bucket").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    return (
        keyed.withColumn("inside", F.sum("size").over(inside) - F.col("size"))
        .join(before, ["place", "bucket"])
        .withColumn("start", F.col("before") + F.col("inside"))
        .drop("bucket", "buckets", "order", "inside", "before")
    )


def mixed_pieces(sizes: DataFrame, slots: int = SLOTS, seed: int = 42, carry: tuple[str, ...] = ()) -> DataFrame:
    """The mix of documents given by doc_id, source and size (in words).

    One row per piece of a document that a slot reads: doc_id, size, source,
    source_size, target, slot, first_word and words.  Reading the pieces by slot
    gives the mix in order.  A document that no slot reads has one row with null
    slot and no words.  Rows that repeat a doc_id count as documents of their own; columns
    in ``carry`` follow, to tell them apart.
    """
    spark = sizes.sparkSession
    sources = source_targets(sizes)
    schedule = slot_schedule([s.target for s in sources], slots)
    own_slots = schedule["place"].value_counts()
    counts = sizes.groupBy("source").agg(F.ceil(F.sqrt(F.count("*"))).alias("buckets"))
    known = spark.createDataFrame(
        [(k, *s, round(s.target), int(own_slots.get(k, 0))) for k, s in enumerate(sources)],
        "place bigint, source string, source_size bigint, target double, demand bigint, slots bigint",
    )
    known = known.join(counts.withColumnRenamed("source", "same"), F.col("source").eqNullSafe(F.col("same"))).drop("same")
    docs = sizes.join(F.broadcast(known.withColumnRenamed("source", "same")), F.col("source").eqNullSafe(F.col("same"))).drop("same")

    # A source's slot r reads its words from r * demand / slots on, rounded down.
    def slot_of(word: Column) -> Column:
        return F.call_function("div", (word + 1) * F.col("slots") - 1, F.col("demand"))

    def first_of(rank: Column) -> Column:
        return F.call_function("div", rank * F.col("demand"), F.col("slots"))

    begins = F.transform(F.expr(f"sequence(0, {MAX_PASSES - 1})"), lambda n: F.col("start") + n * F.col("source_size"))
    read = F.filter(begins, lambda at: (at < F.col("demand")) & (F.col("size") > 0))
    pieces = F.flatten(F.transform(read, lambda at: F.transform(
        F.sequence(slot_of(at), slot_of(F.least(at + F.col("size"), "demand") - 1)),
        lambda rank: F.struct(at.alias("at"), rank.alias("rank")),
    )))
    first = F.greatest("at", first_of(F.col("rank")))
    end = F.least(F.col("at") + F.col("size"), first_of(F.col("rank") + 1))
    in_order = F.broadcast(spark.createDataFrame(schedule, "slot bigint, place bigint, rank bigint"))
    return (
        _on_word_axis(docs, seed)
        .select("doc_id", "size", "source", "source_size", "target", "place", "demand", "slots", *carry, F.inline_outer(pieces))
        .join(in_order, ["place", "rank"], "left")
        .select(
            "doc_id", "size", "source", "source_size", "target", "slot",
            (first - F.col("at")).alias("first_word"), F.coalesce(end - first, F.lit(0)).alias("words"), *carry,
        )
    )


def taken_words(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """How much of each document the mix takes: doc_id, size, source, source_size,
    target and taken (in words, repeats counted; at most three times the size), and
    the columns of ``docs`` in ``carry``.

    Documents without words, null texts included, are taken with none.  A null
    source is a source.  Rows that repeat a doc_id, equal ones too, count as documents of
    their own.  An empty table gives an empty result.
    """
    sizes = with_sizes(docs).select("doc_id", "source", "size", *carry).withColumn("row", F.monotonically_increasing_id())
    sizes = stored(sizes, "document-sizes")
    kept = ("doc_id", "size", "source", "source_size", "target", *carry)
    return mixed_pieces(sizes, carry=("row", *carry)).groupBy("row", *kept).agg(F.sum("words").alias("taken")).drop("row")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a mix of all documents by weights 5, 2, 1 takes of each."""
    return taken_words(read_table(spark, tables_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken", "source")
