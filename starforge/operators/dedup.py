"""Whole-row de-duplication that remembers which copy came first."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_occurrence(
    df: DataFrame,
    key_cols: Sequence[str],
    order_col: str,
    carry: Sequence[str] = (),
    copies_col: str | None = None,
) -> DataFrame:
    """One row per distinct ``key_cols`` tuple (nulls equal nulls).

    ``order_col`` becomes the smallest value among the tuple's rows, and each
    ``carry`` column takes that same row's value; ``copies_col``, when given,
    counts the rows of the tuple.

    This is one hash aggregation: the partial (map-side) step folds every
    copy of a tuple inside a task before the shuffle, so a trip re-sent
    thousands of times costs one shuffled row per task, not thousands.
    ``order_col`` must be unique for the kept row to be well defined.
    """
    if carry:
        # A struct buffer makes this a sort-based aggregation; only pay for it
        # when the first row's other columns are wanted.
        first = F.min(F.struct(F.col(order_col), *[F.col(c) for c in carry])).alias("_first")
    else:
        first = F.min(F.col(order_col)).alias("_first")
    aggs = [first]
    if copies_col:
        aggs.append(F.count(F.lit(1)).alias(copies_col))
    out = df.groupBy(*key_cols).agg(*aggs)
    return out.select(
        *[F.col(k) for k in key_cols],
        (F.col(f"_first.{order_col}") if carry else F.col("_first")).alias(order_col),
        *[F.col(f"_first.{c}").alias(c) for c in carry],
        *([F.col(copies_col)] if copies_col else []),
    )
