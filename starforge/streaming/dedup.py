"""Streaming de-duplication and running totals with checkpoints.

Trip rows arrive as a stream of Parquet files in receive order.  A trip is
the tuple of its 20 data columns; copies differ only in where they came from
(record_id, source file, line).  Spark's streaming ``dropDuplicates`` keeps
whichever copy it meets first inside a micro-batch, which need not be the
earliest, and holds every trip ever seen in the executors' memory.  Here each batch
keeps its earliest copies and leaves out trips that earlier batches emitted.  These are
known by a 128-bit key that is stored with each emitted row, so a restart neither
re-emits nor loses a trip.  A batch reads the keys of all trips before it: few large batches
cost less than many small ones.

Emitted rows and running totals are written once per batch id, so a batch
that is replayed after a failure is not written twice.

Object notices are whole-row copies of each other, so the built-in
``dropDuplicates`` on notice_id is exact for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.plans.trips import DATA_COLUMNS, KEY, ORIGIN_COLUMNS, typed_trip_rows, with_trip_key
from starforge.streaming.files import exists
from starforge.streaming.ingest import write_batch_once

FIRST_COPY_COLUMNS = (*ORIGIN_COLUMNS, *DATA_COLUMNS)

TOTALS_SCHEMA = "VendorID bigint, trips bigint, total_sum double"


def row_stream(spark: SparkSession, folder: str, schema, max_files_per_batch: int = 1) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_batch).parquet(folder)


def first_copies(rows: DataFrame, known: DataFrame | None = None, columns: Sequence[str] = FIRST_COPY_COLUMNS) -> DataFrame:
    """The earliest copy of each trip of ``rows`` whose key isn't ``known``: the key
    and ``columns``, record_id first.

    Copies are folded before they are shuffled, and rows move only once: they are looked up
    where they were grouped.
    """
    keyed = with_trip_key(typed_trip_rows(rows))
    firsts = keyed.groupBy(*KEY[1:]).agg(F.min(F.struct(*columns)).alias("_first")).select(*KEY[1:], "_first.*")
    return firsts if known is None else firsts.join(known.select(*KEY[1:]), list(KEY[1:]), "left_anti")


def _add_totals(previous: DataFrame, delta: DataFrame) -> DataFrame:
    both = previous.unionByName(delta)
    return both.groupBy("VendorID").agg(
        F.sum("trips").cast("bigint").alias("trips"),
        F.sum("total_sum").alias("total_sum"),
    )


def latest_batch(spark: SparkSession, root: str, before: int) -> DataFrame | None:
    """What the last batch with a number below ``before`` stored, if any."""
    for b in range(before - 1, -1, -1):
        if exists(spark, f"{root}/batch={b}/_SUCCESS"):
            return spark.read.parquet(f"{root}/batch={b}")
    return None


def run_first_copies(
    spark: SparkSession, rows: DataFrame, output: str, checkpoint: str, totals_output: str | None = None,
    columns: Sequence[str] = FIRST_COPY_COLUMNS,
) -> None:
    """De-duplicate a stream of trip rows until all available input is
    processed.  Each batch's new first copies go to ``output/batch=N`` with these
    ``columns`` (record_id first); with ``totals_output``, per-vendor running totals
    (trips, total_sum) are kept as one snapshot per batch in ``totals_output/batch=N``."""

    def each(batch: DataFrame, batch_id: int) -> None:
        earlier = [f"{output}/batch={b}" for b in range(batch_id) if exists(spark, f"{output}/batch={b}/_SUCCESS")]
        known = spark.read.parquet(*earlier) if earlier else None
        write_batch_once(first_copies(batch, known, columns), output, batch_id)
        if totals_output is None or exists(spark, f"{totals_output}/batch={batch_id}/_SUCCESS"):
            return
        mine = spark.read.parquet(f"{output}/batch={batch_id}")
        delta = mine.groupBy("VendorID").agg(
            F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum("total_amount").alias("total_sum")
        )
        previous = latest_batch(spark, totals_output, batch_id)
        if previous is None:
            previous = spark.createDataFrame([], TOTALS_SCHEMA)
        write_batch_once(_add_totals(previous, delta), totals_output, batch_id)

    rows.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def first_copies_of(spark: SparkSession, output: str) -> DataFrame:
    """All first copies emitted so far."""
    return spark.read.option("basePath", output).parquet(f"{output}/batch=*").select(*FIRST_COPY_COLUMNS)


def vendor_totals_of(spark: SparkSession, totals_output: str) -> DataFrame:
    """The latest per-vendor running totals."""
    batches = spark.read.option("basePath", totals_output).parquet(f"{totals_output}/batch=*")
    last = batches.agg(F.max("batch")).first()[0]
    return batches.where(F.col("batch") == last).select("VendorID", "trips", "total_sum")


def distinct_notices_stream(notices: DataFrame) -> DataFrame:
    """Streaming: one row per notice_id, the first copy seen."""
    return notices.dropDuplicates(["notice_id"])


def run_append(stream: DataFrame, output: str, checkpoint: str) -> None:
    """Run an append-mode stream into Parquet files until all available input
    is processed (the file sink's log makes the output exactly-once)."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .option("path", output)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
