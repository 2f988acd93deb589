"""Add deliveries of trip rows to the published star, one after the other.

A full refresh reads every row ever received.  Here each delivery's new trips are
added to the eight tables, and the rest stays as published.  Whether a trip is new is
looked up in an index of all known trips, published and switched together with the star: a
128-bit key of the 20 data columns, in the order of pickup days.  Copies of a trip share its
pickup day, so a delivery reads the index only for the days that it has trips of.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.operators import dense_index
from starforge.plans.star import star_tables
from starforge.plans.trips import KEY, TRIP_STAR, distinct_trips, typed_trip_rows, with_trip_key
from starforge.session import new_run_dir, remove_own_folder, write_compactly
from starforge.warehouse import Warehouse

INDEX_TABLE = "known_trips"

# Ranges of pickup days looked up per delivery; few enough for the file reader to skip by.
DAY_RANGES = 8


def day_ranges(days: Sequence[int], most: int = DAY_RANGES) -> list[tuple[int, int]]:
    """The days as at most so many ranges, parted where the gaps between them are widest."""
    days = sorted(set(days))
    gaps = sorted(range(1, len(days)), key=lambda k: days[k - 1] - days[k])[: most - 1]
    starts = [0, *sorted(gaps)]
    return [(days[a], days[b - 1]) for a, b in zip(starts, [*starts[1:], len(days)])] if days else []


def on_days(day: Column, wanted: Sequence[int | None]) -> Column:
    """Whether a day lies in one of the few ranges that hold the wanted ones."""
    ranges = [day.between(a, b) for a, b in day_ranges([d for d in wanted if d is not None])]
    return reduce(Column.__or__, ranges, day.isNull() if None in wanted else F.lit(False))


def add_delivery(spark: SparkSession, rows: DataFrame, warehouse: Warehouse, order_col: str = "record_id") -> int:
    """Add the trips of newly received rows that the star doesn't hold; return their number.

    New trips are numbered on from the last published one, in the order of their first
    received row, so deliveries in receive order give the tables of one full
    refresh, wherever the rows were split.  A delivery without new trips changes nothing.  If
    anything fails, all tables stay as they were.
    """
    fact = TRIP_STAR.fact_name
    if warehouse.exists(fact) and not warehouse.exists(INDEX_TABLE):
        raise ValueError(f"{fact} was published without {INDEX_TABLE}; deliveries can't be added to it")
    received, added = new_run_dir(spark, "delivered-trips"), new_run_dir(spark, "new-trips")
    write_compactly(with_trip_key(distinct_trips(typed_trip_rows(rows, keep=(order_col,)), order_col)), received)
    trips, published = spark.read.parquet(received), 0
    new = trips.select(*KEY[1:], order_col)
    if warehouse.exists(INDEX_TABLE):
        # One row per calendar day at most.
        days = [r[0] for r in trips.select("pickup_day").distinct().collect()]
        known = warehouse.table(INDEX_TABLE).where(on_days(F.col("pickup_day"), days)).select(*KEY[1:])
        new = new.join(known, list(KEY[1:]), "left_anti")
        published = warehouse.table(fact).count()
    # New trips are found and numbered by their keys alone, so that whole trips move only once.
    ids = dense_index(new.select(order_col), order_col, "trip_id")
    numbered = trips.join(ids, order_col).withColumn("trip_id", F.col("trip_id") + F.lit(published))
    write_compactly(numbered, added)
    base = spark.read.parquet(added)
    count = base.count()
    if count or not warehouse.exists(fact):
        index = base.select(*KEY).repartitionByRange("pickup_day", "key_a").sortWithinPartitions("pickup_day")
        warehouse.add({**star_tables(base), INDEX_TABLE: index})
    remove_own_folder(spark, received)
    remove_own_folder(spark, added)
    return count
