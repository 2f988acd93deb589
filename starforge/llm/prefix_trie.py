"""The trie of conversation beginnings, with totals for each of its nodes.

Conversations that begin with the same turns share a path from the root, so the trie
shows what a prefix cache would save.  It is built by halves: every sequence is cut at
half of its depth, the upper halves and the forests of lower halves are built by
themselves in the same way, and then each lower half is hung below the prefix that it
was cut from.  All pieces of one depth are handled in one job, so a conversation of n
turns takes log n jobs and no task ever holds a whole conversation.  Pieces
of up to ``PIECE`` turns are done in one sorted pass.

Names go down the trie (a node's name is a hash of all turns up to it) and totals go up:
each lower half's totals are grafted onto every node of the path above it.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.llm.tables import COMMON_KEYS, joined_by_unique, numbered, stored
from starforge.session import ship_code

# Turns named and summed in one pass.
PIECE = 16
# Conversation ids that go into one string at most, when they are hashed.
ID_RANGE_BITS = 12


def _joined_halves(
    turns: DataFrame, longest: int, piece: int, rows: int, cut_place: Callable[[int], int], takes: Callable[[Column, int], Column],
    carried: dict[str, Column], merged: dict[str, Column],
) -> DataFrame:
    """Join pieces of ``piece`` turns to pieces of twice the length until one holds all.

    At each step one turn of each piece, at place ``cut_place(half)``, hands the columns in
    ``carried`` to the turns of the other half, those for which ``takes(place, half)``
    holds; there they are combined as ``merged`` says.
    """
    half = piece
    while half < longest:
        place, span = F.col("index") % (2 * half), 2 * half
        piece_of = F.floor(F.col("index") / span)
        cuts = turns.where(place == cut_place(half)).select("conv_id", piece_of.alias("piece"), *(c.alias(n) for n, c in carried.items()))
        if half * COMMON_KEYS > rows:
            # Each of these pieces has over half a span of turns, so they are few at any size.
            cuts = F.broadcast(cuts)
        met = turns.withColumn("piece", F.when(takes(place, half), piece_of)).join(cuts, ["conv_id", "piece"], "left")
        changed = F.col(next(iter(carried))).isNotNull()
        turns = stored(
            met.select(*(F.when(changed, merged[c]).otherwise(F.col(c)).alias(c) if c in merged else F.col(c) for c in turns.columns)),
            "trie-pieces",
        )
        half = span
    return turns


def _named(turns: DataFrame, longest: int, piece: int, rows: int) -> DataFrame:
    """Replace the turns' own hashes a and b by names of all turns up to each."""
    so_far = Window.partitionBy("conv_id", F.floor(F.col("index") / piece)).orderBy("index").rowsBetween(Window.unboundedPreceding, 0)
    placed = {c: F.bit_xor(F.xxhash64(F.lit(c), "index", "a", "b")).over(so_far) for c in ("a", "b")}
    turns = stored(turns.withColumns(placed), "trie-pieces")
    return _joined_halves(
        turns, longest, piece, rows, lambda half: half - 1, lambda place, half: place >= half,
        {"upper_a": F.col("a"), "upper_b": F.col("b")},
        {c: F.xxhash64(F.lit(c), "upper_a", "upper_b", "a", "b") for c in ("a", "b")},
    )


def _with_totals(turns: DataFrame, longest: int, piece: int, rows: int) -> DataFrame:
    """Replace leaves and saved by their sums from each turn to its conversation's end."""
    from_here = Window.partitionBy("conv_id", F.floor(F.col("index") / piece)).orderBy(F.desc("index")).rowsBetween(Window.unboundedPreceding, 0)
    turns = stored(turns.withColumns({c: F.sum(c).over(from_here) for c in ("leaves", "saved")}), "trie-pieces")
    return _joined_halves(
        turns, longest, piece, rows, lambda half: half, lambda place, half: place < half,
        {"lower_leaves": F.col("leaves"), "lower_saved": F.col("saved")},
        {c: F.col(c) + F.col(f"lower_{c}") for c in ("leaves", "saved")},
    )


def _hashed_ids(ends: DataFrame) -> DataFrame:
    """(node, depth, ends_sha256): a hash of the ascending conv_ids of each node.

    A node may have any number of ids: they are written out range by range, and a
    task reads the ranges one after the other without holding them.
    """
    ship_code(sys.modules[__name__])
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    ranges = ends.groupBy("node", "depth", F.shiftright("conv_id", ID_RANGE_BITS).alias("range")).agg(ids.alias("ids"))

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, state = None, None
        for batch in batches:
            done = []
            for node, depth, text in zip(batch["node"].tolist(), batch["depth"].tolist(), batch["ids"]):
                if (node, depth) == at:
                    state.update(b"," + text.encode())
                    continue
                if at:
                    done.append((*at, state.hexdigest()))
                at, state = (node, depth), sha256(text.encode())
            yield pd.DataFrame(done, columns=["node", "depth", "ends_sha256"])
        if at:
            yield pd.DataFrame([(*at, state.hexdigest())], columns=["node", "depth", "ends_sha256"])

    return (
        ranges.repartition("node", "depth").sortWithinPartitions("node", "depth", "range")
        .mapInPandas(hashed, "node bigint, depth bigint, ends_sha256 string")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, piece: int = PIECE) -> DataFrame:
    """One row for each different beginning of a conversation, the empty one included.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    ``conversations`` may list further conv_ids, of conversations without turns.  Turns
    are ordered by turn, nulls first, and equal ones by role and a hash of their
    text, so repeated rows are turns of their own.  A null role or text counts as empty.  Rows without conv_id
    belong to no conversation and are left out.  No conversations give an empty result.

    Returns conv_id (the smallest of the conversations that begin so; with depth it
    names the node), depth, parent_conv_id, n_convs, n_children, n_leaves (nodes without
    children in the subtree, the node itself included), saved_tokens (words that all but the first
    conversation need not read again, over the subtree) and ends_sha256 (a hash of the conv_ids that
    end at the node, ascending and joined by commas).
    """
    text, role = F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))
    known = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn", role.alias("role"),
        F.xxhash64(F.lit("a"), role, text).alias("a"), F.xxhash64(F.lit("b"), role, text).alias("b"),
        F.size(F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")).cast("bigint").alias("words"),
    )
    placed = stored(numbered(known, "conv_id", ["turn", "role", "a"]).drop("turn", "role"), "trie-turns")
    rows, longest = placed.agg(F.count("*"), F.coalesce(F.max("size"), F.lit(0))).first()
    named = _named(placed, longest, piece, rows)

    # Of the conversations that share a node, the smallest one stands for it.
    shared = named.groupBy("a", "b").agg(F.min("conv_id").alias("node"), F.count("*").alias("n_convs"))
    paths = stored(
        joined_by_unique(named, stored(shared, "trie-nodes"), ["a", "b"], "n_convs").select(
            "conv_id", (F.col("index") + 1).alias("depth"), "size", "node", "n_convs", "words"
        ),
        "trie-paths",
    )
    above = paths.select("conv_id", (F.col("depth") + 1).alias("depth"), F.col("node").alias("parent"))
    own = stored(paths.where("node = conv_id").join(above, ["conv_id", "depth"], "left").drop("size", "node"), "trie-nodes")
    children = own.where("depth > 1").groupBy(F.col("parent").alias("conv_id"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    nodes = stored(own.join(children, ["conv_id", "depth"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))), "trie-nodes")

    # Every node counts once, on the path of the conversation that stands for it.
    counted = nodes.select(
        "conv_id", "depth", (F.col("n_children") == 0).cast("bigint").alias("leaves"), ((F.col("n_convs") - 1) * F.col("words")).alias("saved")
    )
    weighted = paths.select("conv_id", "depth", "node").join(counted, ["conv_id", "depth"], "left").select(
        "conv_id", (F.col("depth") - 1).alias("index"), "node", F.coalesce("leaves", F.lit(0)).alias("leaves"), F.coalesce("saved", F.lit(0)).alias("saved")
    )
    totals = _with_totals(weighted, longest, piece, rows).groupBy(F.col("node").alias("conv_id"), (F.col("index") + 1).alias("depth")).agg(
        F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")
    )

    everyone = placed.select("conv_id")
    if conversations is not None:
        everyone = everyone.union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint")))
    everyone = stored(everyone.distinct(), "conversations")
    first = everyone.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    smallest = first.first()
    smallest = F.lit(smallest and smallest["conv_id"]).cast("bigint")
    silent = everyone.join(placed.where("index = 0").select("conv_id"), "conv_id", "left_anti")
    ends = paths.where("depth = size").select("conv_id", "node", "depth").unionByName(
        silent.select("conv_id", smallest.alias("node"), F.lit(0).cast("bigint").alias("depth"))
    )

    found = stored(nodes.join(totals, ["conv_id", "depth"]), "trie-totals").select(
        "conv_id", "depth", F.coalesce("parent", smallest).alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    tops = found.where("depth = 1").agg(
        F.count("*").alias("n_children"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"), F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens")
    )
    root = first.withColumn("depth", F.lit(0).cast("bigint")).join(tops.withColumn("depth", F.lit(0).cast("bigint")), "depth").select(
        "conv_id", "depth", F.lit(None).cast("bigint").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"
    )
    hashes = _hashed_ids(ends).withColumnRenamed("node", "conv_id")
    nobody = F.lit(sha256(b"").hexdigest())
    return found.unionByName(root).join(hashes, ["conv_id", "depth"], "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nobody))
