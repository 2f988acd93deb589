"""Physical plan checks: batch jobs stay in the JVM (no Python evaluation),
filters and column pruning reach the Parquet scan, and a window without a
partition key only ever runs over aggregated or top-k rows, never over trip
rows."""

from __future__ import annotations

import pytest

from starforge.plans import landing, reports, star, uploads

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonMapInArrow")
REDUCING_NODES = ("HashAggregate", "SortAggregate", "ObjectHashAggregate", "TakeOrderedAndProject", "GlobalLimit", "CollectLimit")


def _children(node):
    kids = node.children()
    return [kids.apply(i) for i in range(kids.size())]


def _walk(node):
    yield node
    for c in _children(node):
        yield from _walk(c)


def _physical(df):
    return df._jdf.queryExecution().sparkPlan()


def _reduced_before_scan(node) -> bool:
    """True when every path from ``node`` down to a scan passes a reducing node."""
    if any(node.nodeName().startswith(r) for r in REDUCING_NODES):
        return True
    kids = _children(node)
    if not kids:
        return "Scan" not in node.nodeName()
    return all(_reduced_before_scan(k) for k in kids)


JOBS = [
    star.prepared_trips,
    star.trip_copies,
    star.fact_projection,
    star.location_points,
    reports.daily_revenue_running_total,
    reports.hourly_revenue_moving_average,
    reports.vendor_rank_by_day,
    reports.top_pickup_points,
    reports.top_od_pairs,
    reports.fare_total_mismatch,
    reports.data_quality_summary,
    landing.file_row_counts,
    landing.late_trip_rows,
    uploads.upload_line_outcomes,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_shape(spark, sf001, job):
    plan = _physical(job(spark, sf001))
    nodes = list(_walk(plan))
    names = [n.nodeName() for n in nodes]
    assert not [n for n in names if n.startswith(PYTHON_NODES)], names
    for n in nodes:
        if n.nodeName() == "Window" and n.partitionSpec().size() == 0:
            assert all(_reduced_before_scan(k) for k in _children(n)), "unpartitioned window over unreduced rows"


def test_filters_and_pruning_reach_the_scan(spark, sf001):
    text = _physical(landing.late_trip_rows(spark, sf001)).toString()
    scan = [ln for ln in text.splitlines() if "FileScan parquet" in ln and "trip_records" in ln][0]
    pushed = scan.split("PushedFilters: [", 1)[1].split("]", 1)[0]
    assert "IsNotNull(tpep_pickup_datetime)" in pushed
    assert "ReadSchema: struct<record_id:bigint,source_file:string,tpep_pickup_datetime:string>" in scan
    text = _physical(reports.trips_by_pickup_hour(spark, sf001)).toString()
    assert "source_file" not in text and "line_number" not in text


def test_only_small_inputs_are_spread(spark, sf001, monkeypatch):
    from starforge.operators import spread

    small = spark.read.parquet(f"{sf001}/trip_records.parquet")
    assert spread.spread_if_small(small).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(spread, "SMALL_INPUT_BYTES", 10)
    assert spread.spread_if_small(small).rdd.getNumPartitions() == small.rdd.getNumPartitions()


def test_hot_trip_is_folded_before_the_shuffle(spark):
    from pyspark.sql import functions as F

    from starforge.plans.trips import DATA_COLUMNS, prepare_trips

    # Made-up rows: one trip re-sent so often that it is a third of all rows.
    n = 30_000
    base = spark.range(n).select(
        F.col("id").alias("record_id"),
        F.when(F.col("id") % 3 == 0, F.lit(2)).otherwise(F.col("id") % 5 + 1).cast("bigint").alias("VendorID"),
        F.when(F.col("id") % 3 == 0, F.lit("2024-01-01 00:00:00"))
        .otherwise(F.format_string("2024-01-01 %02d:%02d:%02d", F.col("id") % 24, F.col("id") % 60, F.floor(F.col("id") / 60) % 60))
        .alias("tpep_pickup_datetime"),
        F.when(F.col("id") % 3 == 0, F.lit(1.0)).otherwise(F.col("id").cast("double")).alias("fare_amount"),
    )
    keyed = prepare_trips(base)
    distinct = base.drop("record_id").distinct().count()
    assert keyed.count() == distinct
    hot = keyed.where((F.col("fare_amount") == 1.0) & (F.col("tpep_pickup_datetime") == F.lit("2024-01-01 00:00:00").cast("timestamp_ntz"))).collect()
    assert len(hot) == 1 and hot[0].trip_id == 0
    plan = keyed._jdf.queryExecution().executedPlan().toString()
    assert "partial_min(record_id" in plan
    assert len(DATA_COLUMNS) == 20


def test_results_do_not_depend_on_ansi_mode(spark, odd):
    from starforge.plans import star, uploads
    from tests.compare import assert_same_rows

    on_trips = star.prepared_trips(spark, odd).toPandas()
    on_bad = uploads.csv_quarantine_lines(spark, odd).toPandas()
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        off_trips = star.prepared_trips(spark, odd).toPandas()
        off_bad = uploads.csv_quarantine_lines(spark, odd).toPandas()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
    assert_same_rows(off_trips, on_trips, key=["trip_id"])
    assert_same_rows(off_bad, on_bad, key=["file_name", "line_number"])
