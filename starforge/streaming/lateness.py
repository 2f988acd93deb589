"""How late trip rows arrive, and hourly pickup counts that account for it.

Rows stream in by record_id.  A row's delay is how far the newest pickup received
before it lies past the end of the row's own pickup hour.  Each batch stores the key of
its rows' trips with their delay once, under its batch id, and the newest pickup so far, so
a replayed batch changes nothing.  The reports read what is stored: no trip is
left out of an hour because it came late, and a lateness bound can be judged
without running the stream again.

An hour is closed when the newest pickup lies at least the bound past its end.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.time import duration_seconds, hour_start
from starforge.operators.keys import earlier_maximum
from starforge.plans.trips import KEY, PICKUP, typed_trip_rows, with_trip_key
from starforge.streaming.dedup import latest_batch
from starforge.streaming.files import exists
from starforge.streaming.ingest import write_batch_once

# How long after its end an hour stays open.
DEFAULT_BOUND_SECONDS = 2 * 24 * 3600


def _wallclock(moment: dt.datetime | None) -> Column:
    """A wall-clock literal; as text, for a plain literal would take on the session's zone."""
    return F.lit(None if moment is None else str(moment)).cast("timestamp_ntz")


def with_delays(rows: DataFrame, newest_before: dt.datetime | None = None) -> DataFrame:
    """Trip rows that have a pickup: record_id, pickup, the key of their trip, pickup_hour
    and delay in seconds (0 if the hour was not over yet).  ``newest_before`` is the
    newest pickup received before ``rows``."""
    timed = typed_trip_rows(rows, keep=("record_id",)).where(F.col(PICKUP).isNotNull())
    # Rows are moved by record_id and again by trip; the key is a fraction of a whole trip.
    timed = with_trip_key(timed).select("record_id", PICKUP, *KEY[1:])
    newest = F.greatest("newest", _wallclock(newest_before))
    return (
        earlier_maximum(timed, "record_id", PICKUP, "newest")
        .withColumn("pickup_hour", hour_start(PICKUP))
        .withColumn("delay", F.greatest(F.lit(0), F.coalesce(duration_seconds("pickup_hour", newest) - 3600, F.lit(0))))
        .drop("newest")
    )


def run_arrivals(spark: SparkSession, rows: DataFrame, output: str, checkpoint: str) -> None:
    """Store the delays of a stream of trip rows until all available input is
    processed: one folder per batch in ``output``."""
    marks = f"{output.rstrip('/')}_newest"

    def each(batch: DataFrame, batch_id: int) -> None:
        last = latest_batch(spark, marks, batch_id)
        before = last.first()["newest"] if last is not None else None
        write_batch_once(with_delays(batch, before), output, batch_id)
        if not exists(spark, f"{marks}/batch={batch_id}/_SUCCESS"):
            seen = spark.read.parquet(f"{output}/batch={batch_id}").agg(F.max(PICKUP).alias("seen"))
            newest = seen.select(F.greatest("seen", _wallclock(before)).alias("newest"))
            newest.write.mode("overwrite").parquet(f"{marks}/batch={batch_id}")

    rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def hours_received(spark: SparkSession, output: str, bound_seconds: int = DEFAULT_BOUND_SECONDS) -> DataFrame:
    """Per pickup hour received so far: rows, late_rows, trips, late_trips (all
    rows late), max_delay_seconds (of any trip's first row) and closed."""
    arrivals = spark.read.parquet(f"{output}/batch=*")
    newest = arrivals.agg(F.max(PICKUP)).first()[0]
    # A trip's copies share their hour, so the first one received has the smallest delay.
    trips = arrivals.groupBy("pickup_hour", *KEY[1:]).agg(
        F.count("*").alias("rows"), F.count_if(F.col("delay") >= bound_seconds).alias("late_rows"), F.min("delay").alias("delay")
    )
    return trips.groupBy("pickup_hour").agg(
        F.sum("rows").alias("rows"),
        F.sum("late_rows").alias("late_rows"),
        F.count("*").alias("trips"),
        F.count_if(F.col("delay") >= bound_seconds).alias("late_trips"),
        F.max("delay").cast("bigint").alias("max_delay_seconds"),
    ).withColumn("closed", duration_seconds("pickup_hour", _wallclock(newest)) - 3600 >= bound_seconds)


def hourly_counts(spark: SparkSession, output: str, bound_seconds: int = DEFAULT_BOUND_SECONDS) -> DataFrame:
    """Distinct trips per pickup hour, those that came after it closed included
    (``late_trips``), and whether the hour is closed."""
    hours = hours_received(spark, output, bound_seconds)
    return hours.select(
        F.col("pickup_hour").alias("hour_start"), F.timestamp_add("HOUR", F.lit(1), F.col("pickup_hour")).alias("hour_end"),
        "trips", "late_trips", "closed",
    )


def late_row_audit(spark: SparkSession, output: str, bound_seconds: int = DEFAULT_BOUND_SECONDS) -> DataFrame:
    """Per closed hour, what dropping rows beyond the bound would lose."""
    hours = hours_received(spark, output, bound_seconds).where("closed")
    return hours.select(
        "pickup_hour", F.col("rows").alias("received_rows"), F.col("late_rows").alias("dropped_rows"),
        F.col("late_trips").alias("lost_trips"), "max_delay_seconds",
    )
