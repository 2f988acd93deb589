"""Analytical reports over the distinct trips.

Every report reads all of trip_records, removes repeated trips exactly as
the star refresh does, and aggregates.  Aggregations run as partial
(map-side) plus final hash aggregates, so a hot key such as the airport
stand costs one shuffled row per task.  Windows (running totals, moving
averages, ranks) run only on already-aggregated rows, whose number is
bounded by the calendar (days or hours), never by the trip count.

Reports that list individual trips carry ``trip_id`` and therefore number
the trips; the others skip the numbering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.functions import (
    PAYMENT_TYPE_NAMES,
    cents,
    RATE_CODE_NAMES,
    decode,
    grid_cell,
    hour_of_day,
    is_listed_code,
    month_of_year,
    weekday_monday0,
    year_of,
)
from starforge.operators import bernoulli_sample
from starforge.plans import quality as Q
from starforge.plans.trips import DROPOFF, PICKUP, distinct_trips, prepare_trips, typed_trip_rows
from starforge.sources import read_table

AIRPORT_RATE_CODES = (2, 3)

# Trip-distance bands: name, lower bound (inclusive), upper bound (exclusive).
DISTANCE_BANDS = (
    ("under_1", 0.0, 1.0),
    ("1_to_2", 1.0, 2.0),
    ("2_to_5", 2.0, 5.0),
    ("5_to_10", 5.0, 10.0),
    ("10_to_20", 10.0, 20.0),
)

SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 42


def trips_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct trips of all trip_records, without ids."""
    rows = read_table(spark, tables_dir, "trip_records")
    return distinct_trips(typed_trip_rows(rows, keep=("record_id",)))


def keyed_trips_of(spark: SparkSession, tables_dir: str, keep_order: bool = False) -> DataFrame:
    """Distinct trips of all trip_records with their trip_id."""
    return prepare_trips(read_table(spark, tables_dir, "trip_records"), keep_order=keep_order)


def _count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def _count_if(cond: Column) -> Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def pickup_date() -> Column:
    return F.to_date(F.col(PICKUP))


def hour_slot(ts: str) -> Column:
    """The wall-clock timestamp truncated to its hour (TIMESTAMP_NTZ)."""
    t = F.col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


# ---------------------------------------------------------------------------
# Demand and revenue


def trips_by_pickup_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        trips_of(spark, tables_dir)
        .groupBy(hour_of_day(PICKUP).alias("pick_hour"))
        .agg(_count().alias("trips"), F.sum("total_amount").alias("total_amount_sum"), F.avg("trip_distance").alias("avg_trip_distance"))
    )


def trips_by_weekday(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        trips_of(spark, tables_dir)
        .groupBy(weekday_monday0(PICKUP).alias("pick_weekday"))
        .agg(_count().alias("trips"), F.avg("total_amount").alias("avg_total_amount"))
    )


def revenue_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        trips_of(spark, tables_dir)
        .groupBy("payment_type")
        .agg(
            _count().alias("trips"),
            F.sum("fare_amount").alias("fare_sum"),
            F.sum("tip_amount").alias("tip_sum"),
            F.sum("total_amount").alias("total_sum"),
        )
        .select(
            "payment_type",
            decode("payment_type", PAYMENT_TYPE_NAMES).alias("payment_type_name"),
            "trips",
            "fare_sum",
            "tip_sum",
            "total_sum",
        )
    )


def fare_by_rate_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        trips_of(spark, tables_dir)
        .groupBy("RatecodeID")
        .agg(_count().alias("trips"), F.avg("fare_amount").alias("avg_fare_amount"), F.avg("trip_distance").alias("avg_trip_distance"))
        .select(
            "RatecodeID",
            decode("RatecodeID", RATE_CODE_NAMES).alias("rate_code_name"),
            "trips",
            "avg_fare_amount",
            "avg_trip_distance",
        )
    )


def tip_share_by_payment_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        trips_of(spark, tables_dir)
        .where((F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
        .groupBy("payment_type")
        .agg(
            _count().alias("trips"),
            _count_if(F.col("tip_amount") > 0).alias("tipped_trips"),
            (F.sum("tip_amount") / F.sum("fare_amount")).alias("tip_to_fare"),
        )
    )


def distance_band() -> Column:
    d = F.col("trip_distance")
    band = F.when(d.isNull(), "missing").when(d < 0, "negative").when(d == 0, "zero")
    for name, lo, hi in DISTANCE_BANDS:
        band = band.when((d >= lo) & (d < hi), name)
    return band.otherwise("20_plus")


def distance_band_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        trips_of(spark, tables_dir)
        .groupBy(distance_band().alias("band"))
        .agg(_count().alias("trips"), F.avg("fare_amount").alias("avg_fare_amount"), F.avg("total_amount").alias("avg_total_amount"))
    )


def passenger_count_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = trips_of(spark, tables_dir)
    counts = trips.groupBy("passenger_count").agg(_count().alias("trips"))
    total = trips.select(_count()).scalar()
    return counts.select("passenger_count", "trips", (F.col("trips") / total).alias("share"))


def vendor_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        trips_of(spark, tables_dir)
        .groupBy("VendorID", pickup_date().alias("pickup_date"))
        .agg(_count().alias("trips"), F.sum("total_amount").alias("total_amount_sum"))
    )


def monthly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        trips_of(spark, tables_dir)
        .groupBy(year_of(PICKUP).alias("pick_year"), month_of_year(PICKUP).alias("pick_month"))
        .agg(
            _count().alias("trips"),
            F.sum("fare_amount").alias("fare_sum"),
            F.sum("tip_amount").alias("tip_sum"),
            F.sum("total_amount").alias("total_sum"),
        )
    )


def trip_duration_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    timed = F.col(PICKUP).isNotNull() & F.col(DROPOFF).isNotNull()
    minutes = F.when(timed, Q.trip_seconds() / F.lit(60.0))
    return (
        trips_of(spark, tables_dir)
        .groupBy("VendorID")
        .agg(
            _count_if(timed).alias("timed_trips"),
            F.avg(minutes).alias("avg_minutes"),
            F.min(minutes).alias("min_minutes"),
            F.max(minutes).alias("max_minutes"),
            _count_if(Q.dropoff_before_pickup()).alias("negative_trips"),
        )
    )


def airport_trip_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    airport = F.col("RatecodeID").isin(*AIRPORT_RATE_CODES)
    return (
        trips_of(spark, tables_dir)
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(_count().alias("trips"), _count_if(airport).alias("airport_trips"))
        .select("pickup_date", "trips", "airport_trips", (F.col("airport_trips") / F.col("trips")).alias("airport_share"))
    )


def store_and_forward_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    forwarded = Q.flag_cleaned() == "Y"
    return (
        trips_of(spark, tables_dir)
        .groupBy("VendorID")
        .agg(_count().alias("trips"), _count_if(forwarded).alias("forwarded_trips"))
        .select("VendorID", "trips", "forwarded_trips", (F.col("forwarded_trips") / F.col("trips")).alias("forwarded_share"))
    )


def flag_value_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        trips_of(spark, tables_dir)
        .groupBy("store_and_fwd_flag")
        .agg(_count().alias("trips"))
        .select("store_and_fwd_flag", Q.flag_cleaned().alias("cleaned"), "trips")
    )


def daily_revenue_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = (
        trips_of(spark, tables_dir)
        .where(F.col(PICKUP).isNotNull())
        .groupBy(pickup_date().alias("pickup_date"))
        .agg(_count().alias("trips"), F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_sum"))
    )
    upto = Window.orderBy("pickup_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select("pickup_date", "trips", "total_sum", F.sum("total_sum").over(upto).alias("running_total"))


def hourly_revenue_moving_average(spark: SparkSession, tables_dir: str) -> DataFrame:
    hourly = (
        trips_of(spark, tables_dir)
        .where(F.col(PICKUP).isNotNull())
        .groupBy(hour_slot(PICKUP).alias("slot_start"))
        .agg(F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("total_sum"))
    )
    # Slot position in whole hours on the wall clock (no zone, so no DST
    # jumps); slots without trips add nothing to the window.
    slot_hours = F.unix_date(F.to_date("slot_start")).cast("bigint") * 24 + F.hour("slot_start")
    day = Window.orderBy("_slot_hour").rangeBetween(-23, 0)
    return (
        hourly.withColumn("_slot_hour", slot_hours)
        .select("slot_start", "total_sum", (F.sum("total_sum").over(day) / F.lit(24.0)).alias("moving_avg_24h"))
    )


def vendor_rank_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = (
        trips_of(spark, tables_dir)
        .where(F.col(PICKUP).isNotNull() & F.col("VendorID").isNotNull())
        .groupBy(pickup_date().alias("pickup_date"), "VendorID")
        .agg(F.sum("total_amount").alias("total_sum"))
    )
    by_day = Window.partitionBy("pickup_date").orderBy(F.col("total_sum").desc_nulls_last())
    return daily.select("pickup_date", "VendorID", "total_sum", F.dense_rank().over(by_day).cast("bigint").alias("rank"))


def fare_per_mile_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        trips_of(spark, tables_dir)
        .where(F.col(PICKUP).isNotNull() & (F.col("trip_distance") > 0) & F.col("fare_amount").isNotNull())
        .groupBy(hour_of_day(PICKUP).alias("pick_hour"))
        .agg(_count().alias("trips"), F.avg(F.col("fare_amount") / F.col("trip_distance")).alias("avg_fare_per_mile"))
    )


def hourly_demand_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        trips_of(spark, tables_dir)
        .where(F.col(PICKUP).isNotNull())
        .groupBy(weekday_monday0(PICKUP).alias("pick_weekday"), hour_of_day(PICKUP).alias("pick_hour"))
        .agg(_count().alias("trips"), F.avg("total_amount").alias("avg_total_amount"))
    )


# ---------------------------------------------------------------------------
# Places


def top_pickup_points(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    points = (
        trips_of(spark, tables_dir)
        .where(F.col("pickup_longitude").isNotNull() & F.col("pickup_latitude").isNotNull())
        .groupBy("pickup_longitude", "pickup_latitude")
        .agg(_count().alias("trips"))
    )
    order = [F.col("trips").desc(), F.col("pickup_longitude").asc(), F.col("pickup_latitude").asc()]
    leaders = points.orderBy(*order).limit(top)
    return leaders.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "pickup_longitude",
        "pickup_latitude",
        "trips",
    )


def pickup_grid_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        trips_of(spark, tables_dir)
        .where(F.col("pickup_longitude").isNotNull() & F.col("pickup_latitude").isNotNull())
        .groupBy(grid_cell("pickup_longitude").alias("cell_lon"), grid_cell("pickup_latitude").alias("cell_lat"))
        .agg(_count().alias("trips"), F.avg("total_amount").alias("avg_total_amount"))
    )


def top_od_pairs(spark: SparkSession, tables_dir: str, top: int = 50) -> DataFrame:
    coords = ("pickup_longitude", "pickup_latitude", "dropoff_longitude", "dropoff_latitude")
    cells = ("pickup_cell_lon", "pickup_cell_lat", "dropoff_cell_lon", "dropoff_cell_lat")
    trips = trips_of(spark, tables_dir)
    for c in coords:
        trips = trips.where(F.col(c).isNotNull())
    pairs = trips.groupBy(*[grid_cell(c).alias(n) for c, n in zip(coords, cells)]).agg(_count().alias("trips"))
    order = [F.col("trips").desc(), *[F.col(n).asc() for n in cells]]
    leaders = pairs.orderBy(*order).limit(top)
    return leaders.select(F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"), *cells, "trips")


def heavy_hitter_pickup_cells(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Pickup cells holding at least ``share`` of all located trips.

    Counts are exact: a partial aggregation per task shrinks every cell to one
    row before the shuffle, so this stays cheap however many trips a cell has.
    """
    located = (
        trips_of(spark, tables_dir)
        .where(F.col("pickup_longitude").isNotNull() & F.col("pickup_latitude").isNotNull())
        .select(grid_cell("pickup_longitude").alias("cell_lon"), grid_cell("pickup_latitude").alias("cell_lat"))
    )
    cells = located.groupBy("cell_lon", "cell_lat").agg(_count().alias("approx_trips"))
    total = located.select(_count()).scalar()
    return cells.where(F.col("approx_trips") >= F.lit(share) * total)


def approx_distinct_pickup_points(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per vendor, located trips and a HyperLogLog++ estimate of distinct
    exact pickup points (relative standard deviation ``rsd``)."""
    return (
        trips_of(spark, tables_dir)
        .where(F.col("pickup_longitude").isNotNull() & F.col("pickup_latitude").isNotNull())
        .groupBy("VendorID")
        .agg(
            _count().alias("trips"),
            F.approx_count_distinct(F.struct("pickup_longitude", "pickup_latitude"), rsd).cast("bigint").alias("distinct_points"),
        )
    )


def approx_fare_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per payment type, the number of fares and approximate p50, p90, p99
    (Greenwald-Khanna summaries merged across tasks; rank error 1/accuracy)."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        trips_of(spark, tables_dir)
        .where(F.col("fare_amount").isNotNull())
        .groupBy("payment_type")
        .agg(_count().alias("fares"), q.alias("_q"))
        .select(
            "payment_type",
            "fares",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def stratified_trip_sample(
    spark: SparkSession, tables_dir: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Each trip kept with probability ``fraction`` within its vendor stratum;
    the same seed and input keep the same trips."""
    keyed = keyed_trips_of(spark, tables_dir)
    return bernoulli_sample(keyed, fraction, seed, identity=("VendorID", "trip_id")).select(
        "trip_id", "VendorID", "total_amount"
    )


# ---------------------------------------------------------------------------
# Data quality


def unknown_code_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    trips = trips_of(spark, tables_dir)
    rate = trips.where(~is_listed_code("RatecodeID", RATE_CODE_NAMES)).select(
        F.lit("RatecodeID").alias("code_list"), F.col("RatecodeID").alias("code")
    )
    pay = trips.where(~is_listed_code("payment_type", PAYMENT_TYPE_NAMES)).select(
        F.lit("payment_type").alias("code_list"), F.col("payment_type").alias("code")
    )
    return rate.unionAll(pay).groupBy("code_list", "code").agg(_count().alias("trips"))


def fare_total_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    parts = Q.parts_cents()
    return (
        keyed_trips_of(spark, tables_dir)
        .where(Q.fare_total_mismatch())
        .select(
            "trip_id",
            "total_amount",
            (parts / F.lit(100.0)).alias("parts_total"),
            (cents("total_amount") - parts).cast("bigint").alias("difference_cents"),
        )
    )


def negative_amount_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        keyed_trips_of(spark, tables_dir)
        .select("trip_id", "payment_type", "fare_amount", "total_amount", Q.negative_columns().alias("negative_columns"))
        .where(F.col("negative_columns") > 0)
    )


def dropoff_before_pickup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        keyed_trips_of(spark, tables_dir)
        .where(Q.dropoff_before_pickup())
        .select("trip_id", PICKUP, DROPOFF, Q.trip_seconds().alias("duration_seconds"))
    )


def zero_coordinate_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        keyed_trips_of(spark, tables_dir)
        .where(Q.zero_coordinates())
        .select("trip_id", Q.zero_pickup().alias("pickup_zero"), Q.zero_dropoff().alias("dropoff_zero"))
    )


def implied_speed_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        keyed_trips_of(spark, tables_dir)
        .where(Q.speed_over_limit())
        .select("trip_id", "trip_distance", Q.trip_seconds().alias("duration_seconds"), Q.speed_mph().alias("speed_mph"))
    )


def coordinate_bounds_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    keyed = keyed_trips_of(spark, tables_dir).where(Q.outside_box())
    points = keyed.select(
        "trip_id",
        F.inline(
            F.array(
                F.struct(
                    F.lit("pickup").alias("point"),
                    F.col("pickup_longitude").alias("longitude"),
                    F.col("pickup_latitude").alias("latitude"),
                    Q.judged_point_outside("pickup_longitude", "pickup_latitude").alias("outside"),
                ),
                F.struct(
                    F.lit("dropoff").alias("point"),
                    F.col("dropoff_longitude").alias("longitude"),
                    F.col("dropoff_latitude").alias("latitude"),
                    Q.judged_point_outside("dropoff_longitude", "dropoff_latitude").alias("outside"),
                ),
            )
        ),
    )
    return points.where(F.col("outside")).select("trip_id", "point", "longitude", "latitude")


# Checks of the one-page summary, in report order; each names a rule flag.
QUALITY_CHECKS = (
    "fare_total_mismatch",
    "negative_amount",
    "dropoff_before_pickup",
    "zero_coordinates",
    "speed_over_100mph",
    "outside_box",
    "unknown_code",
    "null_pickup",
    "late_arrival",
)


def data_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per check, how many distinct trips fail it and their share of all trips.

    One pass over the trips computes every rule; a trip is late when its first
    received row is a late row of its landed file.
    """
    from starforge.plans.landing import late_trip_rows

    trips = trips_of(spark, tables_dir)
    late = late_trip_rows(spark, tables_dir).select(F.col("record_id").alias("_late_id")).distinct()
    flagged = Q.with_rule_flags(trips).join(late, F.col("record_id") == F.col("_late_id"), "left")
    flagged = flagged.withColumn("late_arrival", F.col("_late_id").isNotNull())
    counts = flagged.agg(_count().alias("_total"), *[_count_if(F.col(c)).alias(c) for c in QUALITY_CHECKS])
    stacked = ", ".join(f"'{c}', `{c}`" for c in QUALITY_CHECKS)
    return counts.selectExpr(f"stack({len(QUALITY_CHECKS)}, {stacked}) AS (check_name, failing_trips)", "_total").select(
        "check_name",
        F.col("failing_trips").cast("bigint").alias("failing_trips"),
        (F.col("failing_trips") / F.col("_total")).alias("share"),
    )
