"""Running values over rows in the order of a unique whole-number column.

A global window ``OVER (ORDER BY x)`` runs in one task.  Instead the rows are
cut into ranges of equal width: ``x`` is unique, so no range holds more rows than
its width.  Each range is worked on by itself and then joined to what the earlier
ranges add up to, a table of one row per range.

Every step is a pure function of the data: a recomputed task after an
executor loss produces the same values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A range spans 2 ** RANGE_BITS positions.
RANGE_BITS = 18


def _range_of(order_col: str, range_bits: int) -> Column:
    return F.shiftright(F.col(order_col).cast("bigint"), range_bits)


def _earlier_ranges(*group: str) -> Window:
    return Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)


def dense_index(
    df: DataFrame, order_col: str, out_col: str, range_bits: int = RANGE_BITS, *, group: Sequence[str] = ()
) -> DataFrame:
    """Add ``out_col`` = 0-based rank of ``order_col`` (unique, non-null), within each
    ``group`` (non-null columns) if there are any."""
    ranged = df.withColumn("_range", _range_of(order_col, range_bits))
    sizes = ranged.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = sizes.select(*group, "_range", F.coalesce(F.sum("_rows").over(_earlier_ranges(*group)), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*group, "_range").orderBy(order_col)
    numbered = ranged.withColumn("_pos", F.row_number().over(within) - 1)
    return (
        numbered.join(offsets, [*group, "_range"])
        .withColumn(out_col, (F.col("_offset") + F.col("_pos")).cast("bigint"))
        .drop("_range", "_offset", "_pos")
    )


def earlier_maximum(
    df: DataFrame, order_col: str, value_col: str, out_col: str, range_bits: int = RANGE_BITS
) -> DataFrame:
    """Add ``out_col`` = largest ``value_col`` among the rows with a smaller
    ``order_col`` (unique, non-null); null for the first row."""
    ranged = df.withColumn("_range", _range_of(order_col, range_bits))
    tops = ranged.groupBy("_range").agg(F.max(value_col).alias("_top"))
    before = tops.select("_range", F.max("_top").over(_earlier_ranges()).alias("_before"))
    within = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_inside", F.max(value_col).over(within))
        .join(before, "_range")
        .withColumn(out_col, F.greatest("_before", "_inside"))
        .drop("_range", "_before", "_inside")
    )
