"""Rides whose trip was sent again with a corrected tip, and what rides share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions.geo import grid_cell, is_zero_point
from starforge.functions.time import hour_of_day, wallclock_instant
from starforge.operators.keys import dense_index
from starforge.plans.trips import DATA_COLUMNS, PICKUP, typed_trip_rows
from starforge.sources import read_table

# What a correction may change; everything else tells rides apart.
CORRECTED = ("tip_amount", "total_amount")

# Pickups at most this far apart could have shared a car; divides an hour evenly.
SHARING_SECONDS = 300


def latest_versions(rows: DataFrame) -> DataFrame:
    """One row per ride: the trip_id and data columns of the version received
    last, and how many distinct ``versions`` the ride has.

    Received rows that are equal in all data columns are copies of one version; a
    copy that arrives later makes its version the latest again.
    """
    versions = typed_trip_rows(rows, keep=("record_id",)).groupBy(*DATA_COLUMNS).agg(
        F.min("record_id").alias("first_id"), F.max("record_id").alias("last_id")
    )
    numbered = dense_index(versions, "first_id", "trip_id")
    ride = [c for c in DATA_COLUMNS if c not in CORRECTED]
    latest = F.max(F.struct("last_id", "trip_id", *CORRECTED)).alias("latest")
    rides = numbered.groupBy(*ride).agg(latest, F.count("*").alias("versions"))
    return rides.select(
        "latest.trip_id", *(F.col(f"latest.{c}") if c in CORRECTED else F.col(c) for c in DATA_COLUMNS), "versions"
    )


def shareable_rides(rides: DataFrame) -> DataFrame:
    """Per pickup hour of day: rides, and how many of them had another ride
    between the same grid cells within SHARING_SECONDS.

    Rides are first counted per pair of cells and time slot, so a busy pair is
    folded before the shuffle.  Two rides of one slot could always have been
    shared; a ride alone in its slot is compared with the nearest other slots.
    Rides without a pickup time or a usable point count as rides only.
    """
    points = [("pickup_longitude", "pickup_latitude"), ("dropoff_longitude", "dropoff_latitude")]
    coords = [c for point in points for c in point]
    usable = F.col(PICKUP).isNotNull()
    for c in coords:
        usable &= F.col(c).isNotNull()
    for point in points:
        usable &= ~is_zero_point(*point)
    second = F.unix_seconds(wallclock_instant(PICKUP))
    slots = (
        rides.select(
            hour_of_day(PICKUP).alias("pick_hour"),
            F.when(usable, F.struct(*(grid_cell(c).alias(c) for c in coords))).alias("cells"),
            F.when(usable, second).alias("second"),
        )
        .groupBy("pick_hour", "cells", F.floor(F.col("second") / SHARING_SECONDS).alias("slot"))
        .agg(F.count("*").alias("n"), F.min("second").alias("first"), F.max("second").alias("last"))
    )
    in_time = Window.partitionBy("cells").orderBy("slot")
    near = (F.col("first") - F.lag("last").over(in_time) <= SHARING_SECONDS) | (
        F.lead("first").over(in_time) - F.col("last") <= SHARING_SECONDS
    )
    shared = F.when(F.col("slot").isNotNull() & ((F.col("n") > 1) | near), F.col("n")).otherwise(0)
    return (
        slots.withColumn("shared", shared)
        .groupBy("pick_hour")
        .agg(F.sum("n").alias("rides"), F.sum("shared").alias("shareable_rides"))
        .withColumn("share", F.col("shareable_rides") / F.col("rides"))
    )


def corrected_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest version of every ride in trip_records."""
    return latest_versions(read_table(spark, tables_dir, "trip_records"))


def shared_ride_potential(spark: SparkSession, tables_dir: str) -> DataFrame:
    """By hour of day, how many rides could have been shared with another."""
    return shareable_rides(corrected_trips(spark, tables_dir))
