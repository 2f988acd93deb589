"""Distinct pickup points of any period of days, answered from one small summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.plans.reports import trips_of
from starforge.plans.trips import PICKUP
from starforge.session import written_once

# 2 ** SKETCH_BITS bytes per day at most; the standard error of a count is 0.8%.
SKETCH_BITS = 14


def daily_points(trips: DataFrame) -> DataFrame:
    """One summary per pickup date: day, trips and points, a sketch of the distinct points.

    Sketches of several days can be merged: a point used on many days counts once.
    """
    lon, lat = "pickup_longitude", "pickup_latitude"
    located = trips.where(F.col(PICKUP).isNotNull() & F.col(lon).isNotNull() & F.col(lat).isNotNull())
    return located.groupBy(F.to_date(PICKUP).alias("day")).agg(
        F.count("*").alias("trips"), F.hll_sketch_agg(F.xxhash64(lon, lat), F.lit(SKETCH_BITS)).alias("points")
    )


def points_by_period(days: DataFrame) -> DataFrame:
    """(first_day, last_day, trips, distinct_points) for every period between two days
    of the daily summaries, single days included.

    Each first day is a group of its own, in which the following days are merged one by one.
    """
    known = [r.day for r in days.select("day").collect()]
    firsts = F.filter(F.lit(known).cast("array<date>"), lambda first: first <= F.col("day"))
    so_far = Window.partitionBy("first_day").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return days.select(F.explode(firsts).alias("first_day"), "day", "trips", "points").select(
        "first_day",
        F.col("day").alias("last_day"),
        F.sum("trips").over(so_far).alias("trips"),
        F.hll_sketch_estimate(F.hll_union_agg("points").over(so_far)).alias("distinct_points"),
    )


def distinct_points_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips and distinct pickup points of every period of days."""
    return points_by_period(written_once(daily_points(trips_of(spark, tables_dir)), "daily-points"))
