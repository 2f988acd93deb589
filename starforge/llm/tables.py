"""Helpers that the corpus jobs share: word pattern, durable intermediates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.session import new_run_dir

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# A key that more than one in so many rows has is common; there are never more common keys than this.
COMMON_KEYS = 1000


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage: what follows never repeats the work behind ``df``, and
    losing an executor loses none of it.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def joined_by_unique(rows: DataFrame, unique: DataFrame, on: list[str], found: str) -> DataFrame:
    """Inner join of ``rows`` to ``unique``, which has one row per key.

    Column ``found`` of ``unique`` counts the rows that have the key.  Common keys
    are broadcast, so that their rows stay where they are; there are at most
    COMMON_KEYS of them, whatever the size of the tables.  Only the other keys are
    shuffled.  Both tables are read more than once, so pass stored ones.
    """
    total = unique.agg(F.sum(found)).first()[0] or 0
    is_common = F.col(found) * COMMON_KEYS > total
    common = F.broadcast(unique.where(is_common))
    others = rows.join(common.select(on), on, "left_anti").join(unique.where(~is_common), on)
    return rows.join(common, on).unionByName(others)


def numbered(rows: DataFrame, group: str, order: Sequence[str], place: str | None = None) -> DataFrame:
    """Add ``index`` (the row's place in its group by ``order``) and ``size`` (rows of the
    group); places count from 0 and nulls come first.

    Rows are sorted by ranges over all tasks, so a group with most of the rows is no
    burden to one of them; places then follow from the number of rows per range and
    group.  ``place`` names a further column for the group's own place among all groups,
    for which one task orders a row for each group and range.
    """
    sorted_rows = rows.repartitionByRange(group, order[0]).sortWithinPartitions(group, *order)
    marked = stored(sorted_rows.withColumn("_row", F.monotonically_increasing_id()), "sorted-rows")
    part = F.shiftright("_row", 33)
    pieces = marked.groupBy(F.col(group).alias("_group"), part.alias("_part")).agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    of_group = Window.partitionBy("_group")
    earlier = F.sum("_rows").over(of_group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.select(
        "_group", "_part", "_first",
        F.coalesce(earlier, F.lit(0)).alias("_before"),
        F.sum("_rows").over(of_group).alias("size"),
        *([(F.dense_rank().over(Window.orderBy("_group")) - 1).cast("bigint").alias(place)] if place else []),
    )
    same = marked[group].eqNullSafe(F.col("_group")) & (part == F.col("_part"))
    return marked.join(pieces, same).withColumn("index", F.col("_row") - F.col("_first") + F.col("_before")).drop(
        "_group", "_part", "_first", "_before", "_row"
    )
