"""A dataset manifest: Merkle trees over the rows of each group, and over the groups.

A row's digest covers all its fields.  The rows of a group are its tree's leaves in
the order of their ids; runs of ``arity`` neighbours are hashed together, level by
level, until one node is left, and these nodes are joined in the same way into one
root for the whole table.  The other nodes of the runs above a row are its proof: from
the row and its proof alone, the root can be worked out again, so that a single row of
a delivery can be checked against a root published earlier.

Every level is one self-join of its nodes: each looks up its siblings by their computed
places, and the first of each run emits the parent.  A level has half the nodes of the
one below (or fewer), so all levels together cost about as much as the first.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starforge.llm.tables import joined_by_unique, numbered, stored

PATH = "array<struct<left:string,right:string>>"


def digest(*parts: Column) -> Column:
    """Lowercase hexadecimal SHA-256 of the parts, one after the other, as UTF-8."""
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def field_bytes(field: Column) -> Column:
    """A field so written that no two rows of fields give the same text: ``-`` if null,
    else its length in bytes, a colon and its value."""
    value = field.cast("string")
    return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value))


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add ``left`` and ``right``: the digests of the other nodes of each node's run."""
    slot = F.col("index") % arity
    found, siblings = nodes, []
    for offset in range(1, arity):
        sibling = F.col("index").bitwiseXOR(F.lit(1)) if arity == 2 else F.col("index") - slot + (slot + offset) % arity
        other = nodes.select("tree", F.col("index").alias("sibling"), F.col("digest").alias(f"digest{offset}"))
        found = found.withColumn("sibling", sibling).join(other, ["tree", "sibling"], "left")
        siblings.append(F.struct(((slot + offset) % arity).alias("slot"), F.col(f"digest{offset}").alias("digest")))

    def side(keep: Callable[[Column], Column]) -> Column:
        # Digests of siblings past the end of the last run are null, which the join skips.
        return F.array_join(F.transform(F.filter(F.sort_array(F.array(*siblings)), keep), lambda s: s["digest"]), "")

    return found.select(*nodes.columns, side(lambda s: s["slot"] < slot).alias("left"), side(lambda s: s["slot"] > slot).alias("right"))


def tree_levels(leaves: DataFrame, arity: int) -> tuple[list[DataFrame], DataFrame]:
    """Fold trees of leaves (tree, index, size, digest) up to their tops.

    Returns the levels from the leaves upward, each with the siblings of its nodes, and
    the tops (tree, digest).  A tree that is down to one node takes no part in further levels.
    """
    levels, tops, nodes = [], [], leaves
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while largest > 1:
        tops.append(nodes.where("size = 1"))
        level = stored(_with_siblings(nodes.where("size > 1"), arity), "tree-level")
        levels.append(level)
        nodes = level.where(F.col("index") % arity == 0).select(
            "tree",
            F.floor(F.col("index") / arity).alias("index"),
            F.ceil(F.col("size") / arity).alias("size"),
            digest(F.col("left"), F.col("digest"), F.col("right")).alias("digest"),
        )
        largest = -(-largest // arity)
    found = nodes.select("tree", "digest")
    for top in tops:
        found = found.unionByName(top.select("tree", "digest"))
    return levels, stored(found, "tree-tops")


def proofs(levels: Sequence[DataFrame], arity: int) -> DataFrame:
    """(tree, index, path) for each leaf of a tree with several; ``path`` holds the
    siblings (left, right) at each level, from the leaf upward."""
    *lower, top = levels
    run = F.array(F.struct("left", "right"))
    above = top.select("tree", "index", run.alias("path"))
    for level in reversed(lower):
        own = level.select("tree", "index", run.alias("own"))
        parents = above.select("tree", F.col("index").alias("parent"), "path")
        joined = own.withColumn("parent", F.floor(F.col("index") / arity)).join(parents, ["tree", "parent"], "left")
        above = joined.select("tree", "index", F.concat("own", F.coalesce("path", F.array().cast(PATH))).alias("path"))
    return above


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest and its path lead to."""
    return F.aggregate(path, leaf, lambda node, run: digest(run["left"], node, run["right"]))


def manifest(
    rows: DataFrame, fields: Sequence[str], group: str, order: str, received: Mapping[str, str] | None = None, arity: int = 2
) -> DataFrame:
    """Every row's digest, the roots above it, its proof, and whether it still fits.

    ``fields`` are the columns that a digest covers.  Trees are built per value of
    ``group``, with rows in the order of ``order``, and joined into one root in the order
    of the groups.  ``received`` names, for fields that may have changed since, the columns
    that hold them as they arrived; the received row is folded with the recorded proof.

    Returns ``order``, leaf, subroot, root, path (the siblings at each level, from the row
    upward), folded_root and verified.  A null group is a group of its own, ahead of the
    others; null ids come first.  Rows that share an id are each returned, ordered by their digests, so
    that equal rows are interchangeable.  The only row of a group is its subroot, and the only
    row of a table is the root.  An empty table gives an empty result.
    """
    arrived = dict(received or {})
    leaves = numbered(
        rows.select(
            F.col(group).alias("group"),
            F.col(order).alias("id"),
            digest(*(field_bytes(F.col(f)) for f in fields)).alias("digest"),
            digest(*(field_bytes(F.col(arrived.get(f, f))) for f in fields)).alias("arrived"),
        ),
        "group",
        ["id", "digest"],
        place="tree",
    )
    leaves = stored(leaves, "leaves")
    levels, subroots = tree_levels(leaves.select("tree", "index", "size", "digest"), arity)
    groups = subroots.count()
    one_tree = [F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("index"), F.lit(groups).cast("bigint").alias("size")]
    upper, roots = tree_levels(subroots.select(*one_tree, "digest"), arity)
    root = roots.first()
    tops = subroots.select("tree", F.col("digest").alias("subroot"), F.lit(root and root["digest"]).cast("string").alias("root"))
    tops = _with_path(tops.withColumn("index", F.col("tree")), upper, arity, ["index"]).withColumnRenamed("path", "above").drop("index")
    sizes = leaves.groupBy("tree").agg(F.count("*").alias("found"))
    placed = joined_by_unique(leaves, stored(tops.join(sizes, "tree"), "tree-tops"), ["tree"], "found")
    path = F.concat("path", "above").alias("path")
    proven = _with_path(placed, levels, arity, ["tree", "index"]).select("id", "digest", "arrived", "subroot", "root", path)
    proven = proven.withColumn("folded_root", folded(F.col("arrived"), F.col("path")))
    return proven.select(
        F.col("id").alias(order), F.col("digest").alias("leaf"), "subroot", "root", "path", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def _with_path(nodes: DataFrame, levels: Sequence[DataFrame], arity: int, on: list[str]) -> DataFrame:
    """Add each node's ``path`` through the levels above; empty for a lone node."""
    none = F.array().cast(PATH)
    if not levels:
        return nodes.withColumn("path", none)
    return nodes.join(proofs(levels, arity).select(*on, "path"), on, "left").withColumn("path", F.coalesce("path", none))


def proof_digest(path: Column) -> Column:
    """One digest for a whole proof: of its siblings, from the row upward, left to right."""
    return digest(F.array_join(F.transform(path, lambda run: F.concat(run["left"], run["right"])), ""))
