"""Raw CSV uploads: typed rows, quarantine, header drift, line accounting,
and the full star refresh from uploads.

The jobs take upload lines as (file_name, line_number, line) rows, either
read from a folder of CSV files (``read_text_lines``) or from a table that
already holds lines.  Receive order for uploads is the files' landing order
(landed_at, then name) followed by line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.plans.landing import distinct_notices, is_data_file
from starforge.plans.star import StarLoad, load_star
from starforge.plans.trips import CLASSIC_COLUMNS, DATA_COLUMNS, TRIP_SCHEMA, prepare_trips
from starforge.session import new_run_dir, remove_own_folder
from starforge.sources import read_table
from starforge.sources.csv_text import ParsedLines, header_layout, parse_lines, read_text_lines
from starforge.warehouse import Warehouse

QUARANTINE_TABLE = "upload_quarantine"

# Lines per file fit in the low bits of a receive position; files take the high bits.
LINE_BITS = 32


def parse_uploads(lines: DataFrame, materialise: bool = True) -> ParsedLines:
    """Parse upload lines into trip columns; by default the outcomes are
    written once to a fresh folder in the shared folder and read back."""
    parsed = parse_lines(lines, TRIP_SCHEMA)
    if not materialise:
        return parsed
    return parsed.materialise(new_run_dir(lines.sparkSession, "parsed-uploads"))


def upload_rows(parsed: ParsedLines) -> DataFrame:
    """Good lines as typed trip rows: file_name, line_number, 20 data columns."""
    return parsed.rows.select("file_name", "line_number", *DATA_COLUMNS)


def upload_line_outcomes_of(parsed: ParsedLines) -> DataFrame:
    """Per file: lines, skipped, good, bad and the bad share of parsed lines."""
    o = F.col("outcome")
    per_file = parsed.outcomes.groupBy("file_name").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.sum(F.when(o == "skipped", 1).otherwise(0)).cast("bigint").alias("skipped"),
        F.sum(F.when(o == "good", 1).otherwise(0)).cast("bigint").alias("good"),
        F.sum(F.when(o == "bad", 1).otherwise(0)).cast("bigint").alias("bad"),
    )
    parsed_lines = F.col("good") + F.col("bad")
    return per_file.select(
        "file_name", "lines", "skipped", "good", "bad",
        F.when(parsed_lines > 0, F.col("bad") / parsed_lines).alias("bad_share"),
    )


def receive_positions(rows: DataFrame, notices: DataFrame) -> DataFrame:
    """Add ``receive_pos``: files ranked by landing time (then name; files
    without a notice last), lines by number within a file.

    The ranking window runs over one row per landed file, not per line.
    """
    landed = distinct_notices(notices).where(is_data_file()).groupBy("file_name").agg(F.min("landed_at").alias("landed_at"))
    files = rows.select("file_name").distinct().join(landed, "file_name", "left")
    ranked = files.select(
        "file_name",
        F.row_number().over(Window.orderBy(F.col("landed_at").asc_nulls_last(), F.col("file_name"))).alias("_file_rank"),
    )
    return rows.join(F.broadcast(ranked), "file_name").withColumn(
        "receive_pos", F.shiftleft(F.col("_file_rank").cast("bigint"), LINE_BITS) + F.col("line_number")
    ).drop("_file_rank")


def refresh_star_from_uploads(
    spark: SparkSession, lines: DataFrame, notices: DataFrame, warehouse: Warehouse
) -> tuple[StarLoad, ParsedLines]:
    """Parse uploads, publish the quarantine, and replace the star with the
    good rows' trips (ids in landing order).  Returns the load and the
    parsed lines, whose intermediates the caller may release."""
    parsed = parse_uploads(lines)
    rows = receive_positions(upload_rows(parsed), notices)
    keyed = prepare_trips(rows, order_col="receive_pos")
    load = load_star(spark, keyed, warehouse)
    warehouse.publish({QUARANTINE_TABLE: parsed.quarantine})
    return load, parsed


def refresh_and_tidy(spark: SparkSession, lines: DataFrame, notices: DataFrame, warehouse: Warehouse) -> None:
    """``refresh_star_from_uploads``, then remove this run's intermediates
    (the parsed lines and the keyed base); the published tables stay."""
    load, parsed = refresh_star_from_uploads(spark, lines, notices, warehouse)
    load.release()
    if parsed.location:
        remove_own_folder(spark, parsed.location)


# ---------------------------------------------------------------------------
# Jobs over a folder of landed tables or a folder of uploaded files.


def csv_scan_files(spark: SparkSession, upload_root: str) -> DataFrame:
    """Typed trip rows of every good line of the CSV files below ``upload_root``."""
    return upload_rows(parse_uploads(read_text_lines(spark, upload_root)))


def csv_quarantine_files(spark: SparkSession, upload_root: str, warehouse: Warehouse) -> DataFrame:
    """Publish the bad lines of the CSV files below ``upload_root``, with their
    reason, as the quarantine table; returns the table."""
    # Filtering on the outcome before it is written would parse every line many times over.
    parsed = parse_uploads(read_text_lines(spark, upload_root))
    warehouse.publish({QUARANTINE_TABLE: parsed.quarantine})
    remove_own_folder(spark, parsed.location)
    return warehouse.table(QUARANTINE_TABLE)


def upload_star_refresh_files(
    spark: SparkSession, upload_root: str, tables_dir: str, warehouse: Warehouse
) -> DataFrame:
    """Star refresh from the CSV files below ``upload_root``; landing times
    come from ``landing_files`` in ``tables_dir``.  Returns the fact table."""
    notices = read_table(spark, tables_dir, "landing_files")
    refresh_and_tidy(spark, read_text_lines(spark, upload_root), notices, warehouse)
    return warehouse.table("fact_table")


def upload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file, how its header departs from the classic layout."""
    return header_layout(read_table(spark, tables_dir, "csv_lines"), CLASSIC_COLUMNS, ("congestion_surcharge",))


def upload_line_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per uploaded file, every line accounted for as header, skipped, good or bad."""
    lines = read_table(spark, tables_dir, "csv_lines").select("file_name", "line_number", "line")
    return upload_line_outcomes_of(parse_uploads(lines, materialise=False))


def csv_scan_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed trip rows of the upload lines stored in ``csv_lines``."""
    lines = read_table(spark, tables_dir, "csv_lines").select("file_name", "line_number", "line")
    return upload_rows(parse_uploads(lines))


def csv_quarantine_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = read_table(spark, tables_dir, "csv_lines").select("file_name", "line_number", "line")
    return parse_uploads(lines).quarantine
