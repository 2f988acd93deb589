"""starforge: turn landed taxi-trip records into a star schema with Spark.

The package reads trip rows as they land (typed Parquet rows or raw CSV
uploads), removes repeated trips, gives every surviving trip a dense id in
the order it was first received, derives calendar, location and decoded-label
dimensions around a fact table, publishes them as Parquet tables, audits them
and joins them back into a flat report.  Every step is a DataFrame or Spark
SQL plan; nothing is collected to the driver except small, bounded values
(bucket boundaries, a single file name).

Layout:
    functions/   column expressions (timestamp parsing, date parts, code labels, points, cells, cents)
    operators/   generic operators (first-occurrence de-duplication, dense ids, star builders, sampling)
    sources/     readers for trip rows, raw CSV text and landing notices
    warehouse/   publishing tables safely, clearing them, counting them
    plans/       the trip model and the jobs and reports built on it
    streaming/   file-stream ingestion and streaming de-duplication
"""

__version__ = "0.1.0"
