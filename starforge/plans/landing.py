"""Landing bookkeeping: object notices, landed files and received rows.

Object notices are delivered at least once; a redelivered notice repeats
its whole row, so any copy stands for the notice.  Notices are few (one per
landed object), so joins of notices with received rows let Spark's adaptive
execution broadcast the deduplicated notices once their measured size is
below its broadcast threshold, and shuffle otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import parse_wallclock
from starforge.plans.trips import DATA_COLUMNS, typed_trip_rows
from starforge.sources import read_table

TRIPS_PREFIX = "landing/trips/"
UPLOADS_PREFIX = "landing/uploads/"
DATA_SUFFIX = ".csv"

NOTICE_COLUMNS = ("notice_id", "file_name", "landed_at", "size_bytes", "content_type", "checksum")


def distinct_notices(notices: DataFrame) -> DataFrame:
    """One row per notice_id (copies of a notice are identical rows)."""
    return notices.dropDuplicates(["notice_id"])


def is_data_file(name: str = "file_name") -> Column:
    """A data object: the name ends in '.csv' exactly (case matters)."""
    return F.col(name).endswith(DATA_SUFFIX)


def file_kind(name: str = "file_name") -> Column:
    c = F.col(name)
    return F.when(c.startswith(TRIPS_PREFIX), "trips").when(c.startswith(UPLOADS_PREFIX), "upload")


def _notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "landing_files")


def landing_notice_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_notices(_notices(spark, tables_dir)).select(*NOTICE_COLUMNS)


def redelivered_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (
        _notices(spark, tables_dir)
        .groupBy("notice_id")
        .agg(F.first("file_name").alias("file_name"), F.count(F.lit(1)).cast("bigint").alias("deliveries"))
        .where(F.col("deliveries") > 1)
    )


def landing_data_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = distinct_notices(_notices(spark, tables_dir)).where(is_data_file())
    return data.select("file_name", "landed_at", "size_bytes", file_kind().alias("kind"))


def daily_landing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_notice = (
        _notices(spark, tables_dir)
        .groupBy("notice_id")
        .agg(
            F.first("file_name").alias("file_name"),
            F.first("landed_at").alias("landed_at"),
            F.first("size_bytes").alias("size_bytes"),
            F.count(F.lit(1)).alias("copies"),
        )
    )
    data = is_data_file()
    return per_notice.groupBy(F.to_date("landed_at").alias("landing_date")).agg(
        F.sum(F.when(data, 1).otherwise(0)).cast("bigint").alias("data_files"),
        F.coalesce(F.sum(F.when(data, F.col("size_bytes"))), F.lit(0)).cast("bigint").alias("data_bytes"),
        F.sum(F.when(data, 0).otherwise(1)).cast("bigint").alias("side_objects"),
        F.sum(F.col("copies") - 1).cast("bigint").alias("redelivered"),
    )


def newest_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The latest-landed trip file with its received rows and distinct trips.

    Picking the file is a top-1 over the (small) notices; counting then reads
    only that file's rows, with the file-name filter pushed into the scan.
    """
    candidates = distinct_notices(_notices(spark, tables_dir)).where(
        F.col("file_name").startswith(TRIPS_PREFIX) & is_data_file()
    )
    newest = candidates.orderBy(F.col("landed_at").desc(), F.col("file_name").desc()).limit(1)
    pick = newest.select("file_name").first()
    rows = read_table(spark, tables_dir, "trip_records")
    # One file name, fetched first, so the filter reaches the Parquet scan.
    mine = rows.where(F.col("source_file") == (pick.file_name if pick else None))
    typed = typed_trip_rows(mine, keep=("source_file",))
    per_trip = typed.groupBy("source_file", *DATA_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    stats = per_trip.groupBy(F.col("source_file").alias("file_name")).agg(
        F.sum("n").cast("bigint").alias("rows"), F.count(F.lit(1)).cast("bigint").alias("trips")
    )
    return newest.select("file_name", "landed_at").join(stats, "file_name", "left").select(
        "file_name", "landed_at", F.coalesce("rows", F.lit(0)).alias("rows"), F.coalesce("trips", F.lit(0)).alias("trips")
    )


def unmatched_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    notices = distinct_notices(_notices(spark, tables_dir))
    received = (
        read_table(spark, tables_dir, "trip_records").select(F.col("source_file").alias("file_name"))
        .unionAll(read_table(spark, tables_dir, "csv_lines").select("file_name"))
        .distinct()
    )
    no_rows = (
        notices.where(is_data_file())
        .join(received, "file_name", "left_anti")
        .select("file_name", F.lit("no_rows").alias("issue"), "landed_at", "size_bytes")
    )
    no_notice = received.join(notices, "file_name", "left_anti").select(
        "file_name",
        F.lit("no_notice").alias("issue"),
        F.lit(None).cast("timestamp_ntz").alias("landed_at"),
        F.lit(None).cast("bigint").alias("size_bytes"),
    )
    return no_rows.unionByName(no_notice)


def late_trip_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Received rows whose pickup is more than one calendar day before their
    file landed (rows of files without a notice are left out)."""
    rows = read_table(spark, tables_dir, "trip_records").where(F.col("tpep_pickup_datetime").isNotNull())
    notices = distinct_notices(_notices(spark, tables_dir)).select(
        F.col("file_name").alias("source_file"), "landed_at"
    )
    # One row per landed object: broadcast, so a file holding a large share of
    # all rows is never gathered into the one task of a shuffle join.
    return late_rows(rows, F.broadcast(notices))


def late_rows(rows: DataFrame, landed: DataFrame) -> DataFrame:
    """``rows`` (record_id, source_file, pickup text) joined to ``landed``
    (source_file, landed_at), keeping those more than a day late."""
    joined = rows.select(
        "record_id", "source_file", parse_wallclock("tpep_pickup_datetime").alias("tpep_pickup_datetime")
    ).join(landed, "source_file")
    days = F.datediff(F.to_date("landed_at"), F.to_date("tpep_pickup_datetime")).cast("bigint")
    return joined.select(
        "record_id", "source_file", "tpep_pickup_datetime", "landed_at", days.alias("days_late")
    ).where(F.col("days_late") > 1)


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per data column, how many received rows hold a true null (one pass)."""
    rows = read_table(spark, tables_dir, "trip_records")
    counts = rows.agg(
        F.count(F.lit(1)).alias("_total"), *[F.count(F.col(c)).alias(f"_n{i}") for i, c in enumerate(DATA_COLUMNS)]
    )
    stacked = ", ".join(f"'{c}', `_n{i}`" for i, c in enumerate(DATA_COLUMNS))
    return counts.selectExpr(f"stack({len(DATA_COLUMNS)}, {stacked}) AS (column_name, present)", "_total").select(
        "column_name",
        (F.col("_total") - F.col("present")).cast("bigint").alias("null_rows"),
        F.col("_total").cast("bigint").alias("total_rows"),
    )


def file_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per source file: rows, distinct trips within the file, line span and
    first record id.  Two aggregations, both with map-side combining, so one
    huge backlog file is spread over many tasks before its final merge."""
    typed = typed_trip_rows(read_table(spark, tables_dir, "trip_records"))
    per_trip = typed.groupBy("source_file", *DATA_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("line_number").alias("lo"),
        F.max("line_number").alias("hi"),
        F.min("record_id").alias("rid"),
    )
    return per_trip.groupBy("source_file").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_trips"),
        F.min("lo").alias("first_line"),
        F.max("hi").alias("last_line"),
        F.min("rid").alias("first_record_id"),
    )


def landed_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count of each landed table: trip_records, csv_lines, landing_files."""
    parts = [
        read_table(spark, tables_dir, t).agg(F.count(F.lit(1)).cast("bigint").alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in ("trip_records", "csv_lines", "landing_files")
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
