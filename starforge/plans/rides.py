"""How rides follow each other in time and place.

All jobs work on rides: the latest version of each trip that was sent again with a
corrected tip.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions.geo import grid_cell, is_zero_point
from starforge.functions.time import wallclock_instant
from starforge.operators.timeline import counts_over_time, next_event
from starforge.plans.corrections import corrected_trips
from starforge.plans.trips import DROPOFF, PICKUP
from starforge.session import written_once

# Share of a place's weight that follows the rides out of it; the rest is dealt out evenly.
FOLLOWED = 0.85
# Steps along the rides between two stored results.
STEPS = 10
# Weights of up to so many cells are sent to all tasks.
BROADCAST_CELLS = 500_000


def _located(lon: str, lat: str) -> Column:
    return F.col(lon).isNotNull() & F.col(lat).isNotNull() & ~is_zero_point(lon, lat)


def _cell(end: str) -> Column:
    """The grid cell of a ride's pickup or dropoff; null if it has no usable point."""
    lon, lat = f"{end}_longitude", f"{end}_latitude"
    return F.when(_located(lon, lat), F.struct(grid_cell(lon).alias("lon"), grid_cell(lat).alias("lat")))


def waits_for_pickup(rides: DataFrame) -> DataFrame:
    """Per ride with a drop-off time and point: its cell, the ride picked up there next
    and the seconds until then.

    A pickup at the very second of the drop-off counts, ties go to the smaller trip_id,
    and a ride never follows itself: one that starts after its own end also asks for
    the pickup after its own.
    """
    seconds = [F.unix_seconds(wallclock_instant(c)) for c in (PICKUP, DROPOFF)]
    ends = rides.select("trip_id", seconds[0].alias("start"), seconds[1].alias("end"), _cell("pickup").alias("origin"), _cell("dropoff").alias("target"))

    def row(cell: str, at: str, event: Column, least: Column) -> Column:
        return F.struct(
            F.col(f"{cell}.lon").alias("cell_lon"), F.col(f"{cell}.lat").alias("cell_lat"), F.col(at).alias("at"),
            event.cast("bigint").alias("event"), least.cast("bigint").alias("least"),
        )

    nothing, asks = F.lit(None), F.col("target").isNotNull() & F.col("end").isNotNull()
    rows = F.array(
        F.when(F.col("origin").isNotNull() & F.col("start").isNotNull(), row("origin", "start", F.col("trip_id"), nothing)),
        F.when(asks, row("target", "end", nothing, F.lit(-1))),
        F.when(asks & (F.col("origin") == F.col("target")) & (F.col("start") >= F.col("end")), row("target", "start", nothing, F.col("trip_id") + 1)),
    )
    timed = ends.select("trip_id", "end", F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("row")).select("trip_id", "end", "row.*")
    found = next_event(timed, ["cell_lon", "cell_lat"])
    other = F.when(F.col("next_event") != F.col("trip_id"), F.struct("next_at", "next_event"))
    nearest = found.groupBy("trip_id", "cell_lon", "cell_lat", "end").agg(F.min(other).alias("next"))
    return nearest.select(
        "trip_id", "cell_lon", "cell_lat", F.col("next.next_event").alias("next_trip_id"), (F.col("next.next_at") - F.col("end")).alias("wait_seconds")
    )


def rides_per_minute(rides: DataFrame) -> DataFrame:
    """(minute_start, under_way): rides on the road at the start of each minute, from
    their pickup, included, to their drop-off, excluded."""
    minute = {n: F.ceil(F.unix_seconds(wallclock_instant(c)) / 60) for n, c in (("start", PICKUP), ("end", DROPOFF))}
    counts = counts_over_time(rides.select(*(m.alias(n) for n, m in minute.items())))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return counts.select((epoch + F.make_dt_interval(mins=F.col("point").cast("int"))).alias("minute_start"), "under_way")


def cell_importance(rides: DataFrame, followed: float = FOLLOWED, precision: float = 5e-4) -> DataFrame:
    """How much of all traffic each grid cell attracts, rides from important cells weighing more.

    A cell passes ``followed`` of its importance on along the rides that leave it, by
    their share; cells that no ride leaves pass it to all alike.  What is dealt out
    alike only scales the result, so every cell starts with a weight of 1, receives what
    follows the rides, step by step, and the weights are divided by their sum at the end.
    This ends once STEPS steps change no cell's share by more than ``precision``; as each
    step carries on ``followed`` of a change at most, all later ones together would change
    it by less.  The steps work on the flows between cells, never
    on rides, and are stored now and then, so that a lost executor repeats only a few.

    Returns cell_lon, cell_lat, rides_in, rides_out and importance, which sums to 1.
    """
    flows = rides.select(_cell("pickup").alias("origin"), _cell("dropoff").alias("target")).where("origin is not null and target is not null")
    flows = written_once(flows.groupBy("origin", "target").agg(F.count("*").alias("rides")), "cell-flows")
    both = F.inline(F.array(
        F.struct(F.col("origin").alias("cell"), F.lit(0).cast("bigint").alias("rides_in"), F.col("rides").alias("rides_out")),
        F.struct(F.col("target").alias("cell"), F.col("rides").alias("rides_in"), F.lit(0).cast("bigint").alias("rides_out")),
    ))
    cells = written_once(flows.select(both).groupBy("cell").agg(F.sum("rides_in").alias("rides_in"), F.sum("rides_out").alias("rides_out")), "flow-cells")
    departing = cells.select(F.col("cell").alias("origin"), "rides_out")
    shares = written_once(flows.join(departing, "origin").select("origin", F.col("target").alias("cell"), (F.col("rides") / F.col("rides_out")).alias("share")), "flow-shares")

    n = cells.count()
    own = cells.select("cell", F.lit(1.0).alias("weight"))

    def step(weights: DataFrame) -> DataFrame:
        passing = weights.select(F.col("cell").alias("origin"), F.col("weight").alias("passed"))
        followers = shares.join(F.broadcast(passing) if n <= BROADCAST_CELLS else passing, "origin")
        received = followers.select("cell", (followed * F.col("passed") * F.col("share")).alias("weight"))
        return received.unionByName(own).groupBy("cell").agg(F.sum("weight").alias("weight"))

    weights, total, change = own, float(n), 1.0
    while total and change > precision:
        former, before = weights.withColumnRenamed("weight", "former"), total
        for _ in range(STEPS):
            weights = step(weights)
        weights = written_once(weights, "cell-weights")
        total = weights.agg(F.sum("weight")).first()[0]
        moved = F.abs(1 - F.col("former") / before * total / F.col("weight"))
        change = weights.join(former, "cell").agg(F.max(moved)).first()[0]
    return cells.join(weights, "cell").select(
        F.col("cell.lon").alias("cell_lon"), F.col("cell.lat").alias("cell_lat"), "rides_in", "rides_out", (F.col("weight") / F.lit(total)).alias("importance")
    )


def next_pickup_wait(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each drop-off, how long until the next pickup in the same area."""
    return waits_for_pickup(corrected_trips(spark, tables_dir))


def trips_under_way(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many rides are on the road at each minute."""
    return rides_per_minute(corrected_trips(spark, tables_dir))


def area_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid cells ranked by the flow of rides between them."""
    return cell_importance(corrected_trips(spark, tables_dir))
