"""Every version of each ride with the period in which it was valid.

Trips are sent again with a corrected tip, and sometimes an older version comes once
more.  The stored history has one row for each change of a ride's version.  A delivery
only adds rows to it, and a period ends where the ride's next one begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.operators.keys import RANGE_BITS, dense_index
from starforge.plans.corrections import CORRECTED
from starforge.plans.deliveries import on_days
from starforge.plans.trips import DATA_COLUMNS, KEY, typed_trip_rows, with_trip_key
from starforge.session import written_once
from starforge.warehouse import Warehouse

HISTORY_TABLE = "ride_versions"
RIDE = ("key_a", "key_b")


def _changes(rows: DataFrame, *within: str) -> DataFrame:
    """The rows that show another version than the ride's row before them."""
    before = Window.partitionBy(*RIDE, *within).orderBy("record_id", F.col("trip_id").desc_nulls_last())
    changed = rows.withColumn("_before", F.lag("version").over(before))
    return changed.where(~F.col("version").eqNullSafe(F.col("_before"))).drop("_before")


def version_changes(rows: DataFrame) -> DataFrame:
    """Where received rows change a ride's version: pickup_day, key_a, key_b, record_id,
    version (its tip and total) and trip_id, null for now.

    Copies are first passed over within ranges of record_id, so that a ride received
    again and again is no burden to one task.
    """
    typed = typed_trip_rows(rows, keep=("record_id",))
    keyed = with_trip_key(typed, [c for c in DATA_COLUMNS if c not in CORRECTED]).select(
        *KEY, "record_id", F.struct(*CORRECTED).alias("version"), F.lit(None).cast("bigint").alias("trip_id")
    )
    ranged = keyed.withColumn("_range", F.shiftright("record_id", RANGE_BITS))
    return _changes(_changes(ranged, "_range").drop("_range"))


def extend_history(spark: SparkSession, rows: DataFrame, warehouse: Warehouse) -> int:
    """Add newly received rows to the stored history; return the number of new periods.

    Deliveries come in the order of record_id; one that is sent twice changes nothing.
    Trips are numbered as in a full refresh, in the order of their first received row.
    """
    both, numbered = written_once(version_changes(rows), "delivered-versions"), 0
    if warehouse.exists(HISTORY_TABLE):
        history = warehouse.table(HISTORY_TABLE)
        numbered = history.agg(F.coalesce(F.max("trip_id") + 1, F.lit(0))).first()[0]
        # One row per calendar day at most.
        days = [r[0] for r in both.select("pickup_day").distinct().collect()]
        known = history.where(on_days(F.col("pickup_day"), days)).join(both.select(*RIDE).distinct(), list(RIDE), "left_semi")
        both = written_once(_changes(known.unionByName(both)), "ride-versions")
    versions = both.groupBy(*RIDE, "version").agg(F.max("trip_id").alias("trip_id"), F.min("record_id").alias("first_id"))
    unnumbered = versions.where("trip_id is null").drop("trip_id")
    fresh = dense_index(unnumbered, "first_id", "trip_id").withColumn("trip_id", F.col("trip_id") + F.lit(numbered))
    ids = versions.where("trip_id is not null").unionByName(fresh).drop("first_id")
    added = written_once(both.where("trip_id is null").drop("trip_id").join(ids, [*RIDE, "version"]), "new-versions")
    count = added.count()
    if count or not warehouse.exists(HISTORY_TABLE):
        columns = (*KEY, "record_id", "version", "trip_id")
        warehouse.add({HISTORY_TABLE: added.select(*columns).repartitionByRange("pickup_day", "key_a").sortWithinPartitions("pickup_day")})
    return count


def version_periods(history: DataFrame) -> DataFrame:
    """One row per period of the stored history: ride_id (the smallest trip_id of the
    ride), valid_from and valid_to (record_id; null if still valid), trip_id and the
    version's tip_amount and total_amount."""
    ride = Window.partitionBy(*RIDE)
    return history.select(
        F.min("trip_id").over(ride).alias("ride_id"),
        F.col("record_id").alias("valid_from"),
        F.lead("record_id").over(ride.orderBy("record_id")).alias("valid_to"),
        "trip_id",
        "version.*",
    )
