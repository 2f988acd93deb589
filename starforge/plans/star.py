"""The daily star refresh and everything that reads the published star.

``refresh_star`` is the job: prepare the trips once, materialise the keyed
trips as Parquet in the shared folder (the one base that all eight tables
project from, so the de-duplication and numbering run once), then publish
the seven dimensions and the fact table together through the warehouse's
snapshot switch.  The other functions read what a refresh published: the
flat report, the count audit, the consistency checks, clearing the tables.

Functions named after a query take ``(spark, tables_dir)``, read the landed
tables from that folder and publish into a fresh database of their own.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import PAYMENT_TYPE_NAMES, RATE_CODE_NAMES, decode, wkt_point
from starforge.operators import build_dimension, build_fact, join_fact, star_report
from starforge.plans.trips import (
    DIMENSIONS,
    KEY,
    REPORT_COLUMNS,
    REPORT_TABLE,
    TRIP_STAR,
    distinct_trips,
    prepare_trips,
    typed_trip_rows,
    with_trip_key,
)
from starforge.session import new_run_dir, remove_own_folder, write_compactly
from starforge.sources import read_table
from starforge.warehouse import Warehouse


@dataclass(frozen=True)
class StarLoad:
    """What one refresh published: the warehouse, the keyed base it built the
    tables from, and each table's snapshot folder."""

    warehouse: Warehouse
    keyed_path: str
    snapshots: dict[str, str]

    def keyed(self) -> DataFrame:
        return self.warehouse.spark.read.parquet(self.keyed_path)

    def release(self) -> None:
        """Remove the keyed base this refresh wrote; the published tables do
        not depend on it.  Call it once nothing still reads ``keyed()``."""
        remove_own_folder(self.warehouse.spark, self.keyed_path)


def fresh_warehouse(spark: SparkSession, prefix: str = "trip_star") -> Warehouse:
    """A new, empty database in the shared folder."""
    return Warehouse(spark, f"{prefix}_{uuid.uuid4().hex[:10]}")


def star_tables(base: DataFrame, keep: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """The seven dimensions and the fact table, each a projection of the keyed trips
    (and of the columns ``keep``)."""
    tables = {d.name: build_dimension(base, d, TRIP_STAR.id_col, keep) for d in DIMENSIONS}
    tables[TRIP_STAR.fact_name] = build_fact(base, TRIP_STAR, keep)
    return tables


def load_star(spark: SparkSession, keyed: DataFrame, warehouse: Warehouse) -> StarLoad:
    """Materialise keyed trips once, then replace all eight tables."""
    keyed_path = new_run_dir(spark, "keyed-trips")
    write_compactly(keyed, keyed_path)
    base = spark.read.parquet(keyed_path)
    snapshots = warehouse.publish(star_tables(base))
    return StarLoad(warehouse, keyed_path, snapshots)


def refresh_star(spark: SparkSession, rows: DataFrame, warehouse: Warehouse, order_col: str = "record_id") -> StarLoad:
    """Full refresh: received rows in, eight published tables out.

    Ids restart at 0 on every run, and each run replaces all previous
    contents.  A failure before the switch leaves every table as it was.
    """
    return load_star(spark, prepare_trips(rows, order_col), warehouse)


def published_dimensions(warehouse: Warehouse) -> dict[str, DataFrame]:
    return {d.name: warehouse.table(d.name) for d in DIMENSIONS}


def analysis_report_of(warehouse: Warehouse) -> DataFrame:
    """The flat trip report over the published tables: the fact joined to all
    seven dimensions, raw values only."""
    return star_report(
        warehouse.table(TRIP_STAR.fact_name), published_dimensions(warehouse), TRIP_STAR, REPORT_COLUMNS
    )


def publish_report(warehouse: Warehouse) -> DataFrame:
    """Replace ``tbl_analysis_report`` with the current report; return its rows."""
    warehouse.publish({REPORT_TABLE: analysis_report_of(warehouse)})
    return warehouse.table(REPORT_TABLE)


def consistency_checks(load: StarLoad) -> DataFrame:
    """One row per check: check_name, failures (0 means passed).

    Evaluating the result fails the job when any check has failures, so a
    broken star can never be reported as audited.
    """
    wh = load.warehouse
    fact = wh.table(TRIP_STAR.fact_name)
    n = fact.count()
    counts = {t: wh.table(t).count() for t in TRIP_STAR.table_names}

    def scalar(name: str, df: DataFrame, expr) -> DataFrame:
        return df.agg(F.coalesce(expr, F.lit(0)).cast("bigint").alias("failures")).select(
            F.lit(name).alias("check_name"), "failures"
        )

    spark = wh.spark
    equal_counts = spark.range(1).select(
        F.lit("equal_counts").alias("check_name"),
        F.lit(sum(1 for c in counts.values() if c != n)).cast("bigint").alias("failures"),
    )
    dense = scalar(
        "dense_ids",
        fact,
        F.sum(F.when(F.col("trip_id").isNull() | (F.col("trip_id") < 0) | (F.col("trip_id") >= n), 1).otherwise(0))
        + (F.count(F.lit(1)) - F.count_distinct("trip_id")),
    )
    unequal = None
    for key in TRIP_STAR.dimension_keys:
        cond = ~F.col(key).eqNullSafe(F.col("trip_id"))
        unequal = cond if unequal is None else unequal | cond
    keys_equal = scalar("keys_equal_trip_id", fact, F.sum(F.when(unequal, 1).otherwise(0)))
    fact_ids = fact.select(F.col("trip_id"))
    orphan_parts = [
        wh.table(d.name).join(fact_ids, F.col(d.key) == F.col("trip_id"), "left_anti").select(F.lit(1).alias("x"))
        for d in DIMENSIONS
    ]
    orphans = orphan_parts[0]
    for p in orphan_parts[1:]:
        orphans = orphans.unionAll(p)
    dimension_ids = scalar("dimension_ids", orphans, F.count(F.lit(1)))
    rate = wh.table("rate_code_dim").select(
        (~F.col("rate_code_name").eqNullSafe(decode("RatecodeID", RATE_CODE_NAMES))).alias("bad")
    )
    pay = wh.table("payment_type_dim").select(
        (~F.col("payment_type_name").eqNullSafe(decode("payment_type", PAYMENT_TYPE_NAMES))).alias("bad")
    )
    labels = scalar("labels_match_codes", rate.unionAll(pay), F.sum(F.when(F.col("bad"), 1).otherwise(0)))
    report = analysis_report_of(wh)
    names = [c for _, c in REPORT_COLUMNS]
    both = report.withColumn("side", F.lit(1)).unionByName(load.keyed().select(*names, F.lit(-1).alias("side")))
    # The rows' short keys are compared, for the rows themselves would all be moved.
    surplus = with_trip_key(both, names).groupBy(*KEY).agg(F.abs(F.sum("side")).alias("rows"))
    report_check = scalar("report_equals_input", surplus, F.sum("rows"))

    out = equal_counts
    for part in (dense, keys_equal, dimension_ids, labels, report_check):
        out = out.unionByName(part)
    return out.select(
        "check_name",
        F.when(
            F.col("failures") > 0,
            F.raise_error(F.concat(F.lit("star check failed: "), F.col("check_name"))),
        )
        .otherwise(F.col("failures"))
        .cast("bigint")
        .alias("failures"),
    )


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables.  Each reads trip_records in full.


def _trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "trip_records")


def _keyed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_trips(_trip_rows(spark, tables_dir))


def prepared_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """trip_id and the 20 data columns of every distinct trip."""
    return _keyed_trips(spark, tables_dir)


def trip_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct trip: its first received row (record id, file, line) and
    how many received rows it had."""
    rows = _trip_rows(spark, tables_dir)
    trips = distinct_trips(typed_trip_rows(rows, keep=("record_id",)), "record_id")
    # The first row's file and line come back through a join on its record id
    # (two narrow columns), which keeps the de-duplication a hash aggregation.
    origin = rows.select("record_id", "source_file", "line_number")
    return trips.select("record_id", F.col("copies").cast("bigint")).join(origin, "record_id").select(
        F.col("record_id").alias("first_record_id"), "source_file", "line_number", "copies"
    )


def _dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return build_dimension(_keyed_trips(spark, tables_dir), TRIP_STAR.dimension(name), TRIP_STAR.id_col)


def datetime_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "datetime_dim")


def passenger_count_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "passenger_count_dim")


def trip_distance_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "trip_distance_dim")


def rate_code_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "rate_code_dim")


def pickup_location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "pickup_location_dim")


def dropoff_location_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "dropoff_location_dim")


def payment_type_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dimension(spark, tables_dir, "payment_type_dim")


def fact_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table as a projection of the keyed trips (no joins)."""
    return build_fact(_keyed_trips(spark, tables_dir), TRIP_STAR)


def location_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pickup and drop-off of every trip as well-known-text points."""
    keyed = _keyed_trips(spark, tables_dir)
    return keyed.select(
        F.col("trip_id").alias("location_id"),
        wkt_point("pickup_longitude", "pickup_latitude").alias("pickup_location"),
        wkt_point("dropoff_longitude", "dropoff_latitude").alias("dropoff_location"),
    )


def star_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh the star from all trip_records; return the published fact table."""
    wh = fresh_warehouse(spark)
    refresh_star(spark, _trip_rows(spark, tables_dir), wh).release()
    return wh.table(TRIP_STAR.fact_name)


def fact_assembly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact table assembled by joining the keyed trips to the seven
    published dimension tables."""
    wh = fresh_warehouse(spark)
    load = refresh_star(spark, _trip_rows(spark, tables_dir), wh)
    return join_fact(load.keyed(), published_dimensions(wh), TRIP_STAR)


def analysis_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark)
    refresh_star(spark, _trip_rows(spark, tables_dir), wh).release()
    return analysis_report_of(wh)


def report_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark)
    refresh_star(spark, _trip_rows(spark, tables_dir), wh).release()
    return publish_report(wh)


def row_count_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark)
    refresh_star(spark, _trip_rows(spark, tables_dir), wh).release()
    return wh.row_counts(TRIP_STAR.table_names)


def star_consistency_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    wh = fresh_warehouse(spark)
    load = refresh_star(spark, _trip_rows(spark, tables_dir), wh)
    checks = consistency_checks(load)
    # Run here, so that a broken star fails the job whatever is done with the six rows.
    return spark.createDataFrame(checks.collect(), checks.schema)


def truncate_star(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fill the star and the report, then clear all nine tables; one row per
    table with its row count (0) and its column count (kept definitions)."""
    wh = fresh_warehouse(spark)
    refresh_star(spark, _trip_rows(spark, tables_dir), wh).release()
    publish_report(wh)
    names = (*TRIP_STAR.table_names, REPORT_TABLE)
    wh.truncate(names)
    counts = wh.row_counts(names)
    widths = spark.createDataFrame([(n, len(wh.table(n).columns)) for n in names], "table_name string, column_count bigint")
    return counts.join(widths, "table_name").select("table_name", "row_count", "column_count")


def overwrite_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the fact of the earliest-landed trip file, then overwrite it with
    the fact of all trip_records; return what the table holds."""
    rows = _trip_rows(spark, tables_dir)
    notices = read_table(spark, tables_dir, "landing_files").dropDuplicates(["notice_id"])
    files = rows.select(F.col("source_file").alias("file_name")).distinct()
    first = (
        notices.join(files, "file_name", "left_semi")
        .orderBy(F.col("landed_at").asc(), F.col("file_name").asc())
        .select("file_name")
        .first()
    )
    wh = fresh_warehouse(spark)
    fact = TRIP_STAR.fact_name
    first_rows = rows.where(F.col("source_file") == first["file_name"]) if first else rows.where(F.lit(False))
    keyed_a = prepare_trips(first_rows)
    wh.publish({fact: build_fact(keyed_a, TRIP_STAR)})
    keyed_b = prepare_trips(rows)
    wh.publish({fact: build_fact(keyed_b, TRIP_STAR)})
    return wh.table(fact)


__all__ = [
    "StarLoad",
    "analysis_report",
    "analysis_report_of",
    "consistency_checks",
    "fresh_warehouse",
    "load_star",
    "publish_report",
    "refresh_star",
    "star_refresh",
    "star_tables",
]


# ---------------------------------------------------------------------------
# The building blocks on their own, over all of trip_records.


def surrogate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct trip's first record_id and the dense id it receives."""
    keyed = prepare_trips(_trip_rows(spark, tables_dir), keep_order=True)
    return keyed.select(F.col("record_id").alias("first_record_id"), "trip_id")


def parsed_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every received row's two timestamp texts parsed as wall-clock times."""
    rows = typed_trip_rows(_trip_rows(spark, tables_dir), keep=("record_id",))
    return rows.select("record_id", "tpep_pickup_datetime", "tpep_dropoff_datetime")


def _date_part(spark: SparkSession, tables_dir: str, part: str) -> DataFrame:
    from starforge.functions import day_of_month, hour_of_day, month_of_year, weekday_monday0, year_of

    fn = {"hour": hour_of_day, "day": day_of_month, "month": month_of_year, "year": year_of, "weekday": weekday_monday0}[part]
    keyed = _keyed_trips(spark, tables_dir)
    return keyed.select("trip_id", fn("tpep_pickup_datetime").alias(f"pick_{part}"), fn("tpep_dropoff_datetime").alias(f"drop_{part}"))


def trip_hours(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _date_part(spark, tables_dir, "hour")


def trip_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _date_part(spark, tables_dir, "day")


def trip_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _date_part(spark, tables_dir, "month")


def trip_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _date_part(spark, tables_dir, "year")


def trip_weekdays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _date_part(spark, tables_dir, "weekday")


def decoded_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per code list and code value present among the trips: its decoded
    name (null when unlisted) and how many trips carry it."""
    keyed = _keyed_trips(spark, tables_dir)
    rate = keyed.groupBy(F.col("RatecodeID").alias("code")).agg(F.count(F.lit(1)).cast("bigint").alias("trips")).select(
        F.lit("RatecodeID").alias("code_list"), "code", decode("code", RATE_CODE_NAMES).alias("name"), "trips"
    )
    pay = keyed.groupBy(F.col("payment_type").alias("code")).agg(F.count(F.lit(1)).cast("bigint").alias("trips")).select(
        F.lit("payment_type").alias("code_list"), "code", decode("code", PAYMENT_TYPE_NAMES).alias("name"), "trips"
    )
    return rate.unionByName(pay)
