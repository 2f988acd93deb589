"""Vendors that stop sending trips while others go on.

Each batch of the stream stores which vendors had a pickup in which hours: a few rows,
folded before they are shuffled.  Silences are read from all hours stored so far, so a row that
comes late corrects a silence reported before, and batch sizes don't matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.time import hour_start
from starforge.plans.trips import PICKUP, typed_trip_rows
from starforge.streaming.ingest import write_batch_once

# Active hours without a trip after which a vendor counts as silent.
LEAST_HOURS = 6


def hours_heard(rows: DataFrame) -> DataFrame:
    """The distinct (VendorID, hour) in which trips of ``rows`` started."""
    timed = typed_trip_rows(rows).where(F.col(PICKUP).isNotNull())
    return timed.select("VendorID", hour_start(PICKUP).alias("hour")).distinct()


def run_hours_heard(rows: DataFrame, output: str, checkpoint: str) -> None:
    """Store the hours heard of a stream of trip rows until all available input is
    processed, once per batch id."""

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(hours_heard(batch), output, batch_id)

    rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def silences(heard: DataFrame, least_hours: int = LEAST_HOURS) -> DataFrame:
    """Per vendor and run of at least ``least_hours`` active hours without a trip of its own,
    after its first hour: silent_from, silent_hours and resumed_at (null if it still is silent).

    An hour is active if anyone sent a trip in it, unknown vendors included; other hours
    neither count nor end a run.  ``heard`` may repeat its rows.
    """
    in_order = Window.orderBy("hour")  # one row per hour of the calendar
    active = heard.select("hour").distinct().select(
        "hour", F.row_number().over(in_order).alias("place"), F.lead("hour").over(in_order).alias("silent_from"), F.count("*").over(Window.partitionBy()).alias("hours")
    )
    own = Window.partitionBy("VendorID").orderBy("hour")
    runs = heard.where("VendorID is not null").distinct().join(active, "hour").select(
        "VendorID", "silent_from",
        (F.coalesce(F.lead("place").over(own), F.col("hours") + 1) - F.col("place") - 1).cast("bigint").alias("silent_hours"),
        F.lead("hour").over(own).alias("resumed_at"),
    )
    return runs.where((F.col("silent_hours") >= least_hours) & (F.col("silent_hours") > 0))


def silences_of(spark: SparkSession, output: str, least_hours: int = LEAST_HOURS) -> DataFrame:
    """The silences after all batches so far."""
    return silences(spark.read.parquet(f"{output}/batch=*"), least_hours)
