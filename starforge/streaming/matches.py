"""Landing times for trip rows, whichever of the two streams runs ahead.

Trip rows and landing notices are read by one query with one checkpoint.  Each batch
stores what it received and writes its new matches: its rows with all notices so far,
and its notices with the rows of earlier batches.  Every pair thus meets in exactly one
batch, however far apart its sides arrive.  What waits for a match lies in two-column
Parquet files instead of the executors' state, and rows of files that no new
notice can name are skipped by the files' own statistics.

All folders are written once per batch id, so a replayed batch repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.streaming.ingest import write_batch_once

ROWS = "record_id bigint, source_file string"
NOTICES = "notice_id bigint, source_file string, landed_at timestamp_ntz"
MATCHES = "record_id bigint, notice_id bigint, source_file string, landed_at timestamp_ntz"


def _batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    return spark.read.schema(f"{schema}, batch bigint").option("basePath", root).parquet(f"{root}/batch=*")


def _new_notices(received: DataFrame, known: DataFrame | None) -> DataFrame:
    """Redelivered notices repeat their notice_id; the first copy stands for all."""
    distinct = received.dropDuplicates(["notice_id"])
    return distinct if known is None else distinct.join(known, "notice_id", "left_anti")


def run_matches(spark: SparkSession, rows: DataFrame, notices: DataFrame, output: str, checkpoint: str) -> None:
    """Match a stream of trip rows (record_id, source_file) with a stream of notices
    (notice_id, file_name, landed_at) until all available input is processed."""
    rows_root, notices_root = (f"{output.rstrip('/')}_{side}" for side in ("rows", "notices"))
    both = rows.select("record_id", "source_file", F.lit(False).alias("is_notice")).unionByName(
        notices.select("notice_id", F.col("file_name").alias("source_file"), "landed_at", F.lit(True).alias("is_notice")),
        allowMissingColumns=True,
    )

    def each(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write_batch_once(batch.where("not is_notice").select("record_id", "source_file"), rows_root, batch_id)
        known = _batches(session, notices_root, NOTICES).where(F.col("batch") < batch_id) if batch_id else None
        received = batch.where("is_notice").select("notice_id", "source_file", "landed_at")
        write_batch_once(_new_notices(received, known), notices_root, batch_id)

        stored_rows = _batches(session, rows_root, ROWS)
        stored_notices = _batches(session, notices_root, NOTICES).where(F.col("batch") <= batch_id)
        fresh = stored_notices.where(F.col("batch") == batch_id).drop("batch")
        found = stored_rows.where(F.col("batch") == batch_id).drop("batch").join(stored_notices.drop("batch"), "source_file")
        first, last = fresh.agg(F.min("source_file"), F.max("source_file")).first()
        if batch_id and first is not None:
            waiting = stored_rows.where((F.col("batch") < batch_id) & F.col("source_file").between(first, last))
            found = found.unionByName(waiting.drop("batch").join(fresh, "source_file"))
        write_batch_once(found.select("record_id", "notice_id", "source_file", "landed_at"), output, batch_id)

    both.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def matches_of(spark: SparkSession, output: str) -> DataFrame:
    """All matches so far: record_id, notice_id, source_file and landed_at, one row per
    received row and distinct notice of its file."""
    return _batches(spark, output, MATCHES).drop("batch")
