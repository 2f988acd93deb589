"""Spreading small inputs over all cores."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Inputs up to this size (by the plan's size estimate: file bytes for a
# scan) may be spread; anything larger arrives split across enough tasks.
SMALL_INPUT_BYTES = 256 * 1024 * 1024


def spread_if_small(df: DataFrame) -> DataFrame:
    """Round-robin a small input over all cores when it arrives in fewer
    partitions than there are cores (a table of one or two row groups), so
    per-row work such as parsing does not run in one or two tasks.

    Large inputs are returned unchanged: they already come in many splits,
    and a shuffle of all their rows would cost far more than it saves.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    if int(str(size)) > SMALL_INPUT_BYTES:
        return df
    return df.repartition(cores)
