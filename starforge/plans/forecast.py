"""Pickups expected per area and day in the coming week.

An area's forecast is its share of the city's rides on that weekday, times the rides the
city has on such a day.  Older days weigh less.  A weekday's share leans on the area's
share over all days, the more so the fewer rides that weekday has.  How fast days lose
weight and how far weekdays lean are settled by a trial on the last earlier weeks.

Rides are folded to one row per area and day first; all else works on that table.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.geo import grid_cell, is_zero_point
from starforge.plans.corrections import corrected_trips
from starforge.plans.trips import PICKUP
from starforge.session import written_once

CELL = ("cell_lon", "cell_lat")
FORECAST_DAYS = 7
TRIAL_DAYS = 28


class Setting(NamedTuple):
    half_life: float  # days after which a day weighs half
    lean: float  # rides that an area's share over all days counts for in a weekday's share


SETTINGS = tuple(Setting(h, k) for h in (14.0, 56.0, 224.0) for k in (100.0, 10_000.0))
UNTRIED = Setting(56.0, 10_000.0)


def daily_pickups(rides: DataFrame) -> DataFrame:
    """(cell_lon, cell_lat, pickup_date, rides) of the rides with a pickup time and point."""
    lon, lat = "pickup_longitude", "pickup_latitude"
    located = F.col(lon).isNotNull() & F.col(lat).isNotNull() & ~is_zero_point(lon, lat)
    return (
        rides.where(F.col(PICKUP).isNotNull() & located)
        .groupBy(grid_cell(lon).alias("cell_lon"), grid_cell(lat).alias("cell_lat"), F.to_date(PICKUP).alias("pickup_date"))
        .agg(F.count("*").alias("rides"))
    )


def _per_weekday(amount: Column) -> Column:
    """Sums of ``amount`` by weekday of pickup_date, Monday first."""
    return F.array(*(F.sum(F.when(F.weekday("pickup_date") == k, amount).otherwise(0.0)) for k in range(7)))


def _total(sums: str) -> Column:
    return F.aggregate(sums, F.lit(0.0), lambda a, b: a + b)


def expected_pickups(daily: DataFrame, first_day: dt.date, days: int, settings: tuple[Setting, ...]) -> DataFrame:
    """Forecasts for ``days`` days from ``first_day`` on, from earlier days alone: one row per
    setting, day and cell with an earlier ride."""
    earlier = daily.where(F.col("pickup_date") < F.lit(first_day))
    newest = F.lit(earlier.agg(F.max("pickup_date")).first()[0]).cast("date")
    half_lives = F.array(*(F.lit(h) for h in sorted({s.half_life for s in settings})))
    aged = earlier.withColumn("half_life", F.explode(half_lives)).withColumn(
        "weight", F.pow(F.lit(2.0), -F.datediff(newest, "pickup_date") / F.col("half_life"))
    )
    rides = _per_weekday(F.col("rides") * F.col("weight"))
    cells = aged.groupBy("half_life", *CELL).agg(rides.alias("cell"))
    dates = aged.select("half_life", "pickup_date", "weight").distinct().groupBy("half_life").agg(_per_weekday(F.col("weight")).alias("dates"))
    city = aged.groupBy("half_life").agg(rides.alias("city")).join(dates, "half_life")

    tried = F.array(*(F.struct(F.lit(s.half_life).alias("for"), F.lit(s.lean).alias("lean")) for s in settings))
    coming = F.array(*(F.lit(first_day + dt.timedelta(n)) for n in range(days)))
    weekday = F.weekday("pickup_date")
    share = (F.get("cell", weekday) + F.col("lean") * _total("cell") / _total("city")) / (F.get("city", weekday) + F.col("lean"))
    # A weekday's rides lean on one day of average size, so that a weekday never seen has some.
    volume = (F.get("city", weekday) + _total("city") / _total("dates")) / (F.get("dates", weekday) + 1)
    return (
        cells.join(city, "half_life")
        .select("*", F.inline(tried)).where(F.col("for") == F.col("half_life"))
        .withColumn("pickup_date", F.explode(coming))
        .select("half_life", "lean", *CELL, "pickup_date", (share * volume).alias("forecast_pickups"))
    )


def best_setting(daily: DataFrame, first_day: dt.date, days: int = TRIAL_DAYS) -> Setting:
    """The setting whose forecasts of the last ``days`` days before ``first_day`` split each
    day's rides among the areas with the smallest absolute error."""
    start = first_day - dt.timedelta(days)
    seen = daily.where((F.col("pickup_date") >= F.lit(start)) & (F.col("pickup_date") < F.lit(first_day)))
    tried = expected_pickups(daily, start, days, SETTINGS).join(seen, [*CELL, "pickup_date"], "left").fillna(0, ["rides"])
    setting = ["half_life", "lean"]
    scales = tried.groupBy(*setting, "pickup_date").agg((F.sum("rides") / F.sum("forecast_pickups")).alias("scale"))
    error = F.sum(F.abs(F.col("rides") - F.col("scale") * F.col("forecast_pickups"))).alias("error")
    errors = tried.join(scales, [*setting, "pickup_date"]).groupBy(*setting).agg(error).collect()
    return Setting(*min(errors, key=lambda r: (r.error, r.half_life, r.lean))[:2]) if errors else UNTRIED


def forecast_last_week(rides: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Forecasts for the ``days`` days that end with the latest pickup date, from earlier
    rides alone: cell_lon, cell_lat, pickup_date and forecast_pickups.

    Cells without an earlier ride have no row; without any earlier ride the result is empty.
    """
    daily = written_once(daily_pickups(rides), "daily-pickups")
    latest = daily.agg(F.max("pickup_date")).first()[0] or dt.date(1970, 1, 1)
    first_day = latest - dt.timedelta(days - 1)
    forecasts = expected_pickups(daily, first_day, days, (best_setting(daily, first_day),))
    return forecasts.select(*CELL, "pickup_date", "forecast_pickups")


def cell_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickups expected per area on each of the last seven days, to be held against what came."""
    return forecast_last_week(corrected_trips(spark, tables_dir))
