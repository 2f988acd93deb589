"""The star: dimensions, fact, refresh, report, audits and table operations."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from starforge.operators import join_fact
from starforge.plans import star
from starforge.plans.oracles import reference_sql
from starforge.plans.trips import REPORT_TABLE, TRIP_SCHEMA, TRIP_STAR, prepare_trips
from starforge.sources import read_table
from starforge.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    (star.datetime_dimension, "datetime_dimension", ["datetime_id"]),
    (star.passenger_count_dimension, "passenger_count_dimension", ["passenger_count_id"]),
    (star.trip_distance_dimension, "trip_distance_dimension", ["trip_distance_id"]),
    (star.rate_code_dimension, "rate_code_dimension", ["rate_code_id"]),
    (star.pickup_location_dimension, "pickup_location_dimension", ["pickup_location_id"]),
    (star.dropoff_location_dimension, "dropoff_location_dimension", ["dropoff_location_id"]),
    (star.payment_type_dimension, "payment_type_dimension", ["payment_type_id"]),
    (star.fact_projection, "fact_table", ["trip_id"]),
    (star.location_points, "location_points", ["location_id"]),
    (star.trip_copies, "trip_copies", ["first_record_id"]),
    (star.star_refresh, "fact_table", ["trip_id"]),
    (star.fact_assembly, "fact_table", ["trip_id"]),
    (star.analysis_report, "analysis_report", None),
    (star.report_table, "analysis_report", None),
    (star.row_count_audit, "star_row_counts", ["table_name"]),
    (star.star_consistency_check, "star_checks_passed", ["check_name"]),
    (star.truncate_star, "cleared_tables", ["table_name"]),
    (star.overwrite_load, "fact_table", ["trip_id"]),
]


def test_refresh_replaces_and_is_repeatable(spark, sf0001, sf001):
    wh = star.fresh_warehouse(spark, "test_repeat")
    big = read_table(spark, sf001, "trip_records")
    small = read_table(spark, sf0001, "trip_records")
    star.refresh_star(spark, big, wh)
    first = star.refresh_star(spark, small, wh)
    fact_a = wh.table("fact_table").toPandas()
    counts = {t: wh.table(t).count() for t in TRIP_STAR.table_names}
    assert len(set(counts.values())) == 1
    assert counts["fact_table"] == first.keyed().count()
    assert sorted(fact_a.trip_id) == list(range(len(fact_a)))
    star.refresh_star(spark, small, wh)
    assert_same_rows(wh.table("fact_table").toPandas(), fact_a, key=["trip_id"])


def test_failed_refresh_leaves_previous_tables(spark, sf0001):
    wh = star.fresh_warehouse(spark, "test_fail")
    rows = read_table(spark, sf0001, "trip_records")
    star.refresh_star(spark, rows, wh)
    before = {t: wh.table(t).count() for t in TRIP_STAR.table_names}
    # A made-up bad row: its pickup text cannot be parsed, so the load must fail.
    bad = rows.limit(5).withColumn("tpep_pickup_datetime", F.lit("not recorded")).withColumn(
        "record_id", F.col("record_id") + 10_000_000
    )
    with pytest.raises(Exception):
        star.refresh_star(spark, rows.unionByName(bad), wh)
    after = {t: wh.table(t).count() for t in TRIP_STAR.table_names}
    assert after == before


def test_removing_a_dimension_row_removes_that_trip(spark, sf0001):
    wh = star.fresh_warehouse(spark, "test_remove")
    load = star.refresh_star(spark, read_table(spark, sf0001, "trip_records"), wh)
    dims = star.published_dimensions(wh)
    dims["payment_type_dim"] = dims["payment_type_dim"].where(F.col("payment_type_id") != 7)
    fact = join_fact(load.keyed(), dims, TRIP_STAR)
    n = load.keyed().count()
    assert fact.count() == n - 1
    assert fact.where(F.col("trip_id") == 7).count() == 0
    wh.publish({"payment_type_dim": dims["payment_type_dim"]})
    audit = {r.table_name: r.row_count for r in wh.row_counts(TRIP_STAR.table_names).collect()}
    assert audit["payment_type_dim"] == n - 1
    assert all(v == n for k, v in audit.items() if k != "payment_type_dim")
    assert star.analysis_report_of(wh).count() == n - 1


def test_report_follows_keys_that_differ_from_the_id(spark, sf0001):
    wh = star.fresh_warehouse(spark, "test_linked")
    star.refresh_star(spark, read_table(spark, sf0001, "trip_records"), wh).release()
    report = star.analysis_report_of(wh)
    assert report._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") <= 8
    shift = 1_000_000
    renumbered = wh.table("rate_code_dim").withColumn("rate_code_id", F.col("rate_code_id") + shift)
    wh.publish({"rate_code_dim": renumbered, "fact_table": wh.table("fact_table").withColumn("rate_code_id", F.col("rate_code_id") + shift)})
    linked = star.analysis_report_of(wh)
    assert linked.count() == report.count() > 0
    assert linked.exceptAll(report).count() == 0


def test_consistency_check_fails_on_broken_star(spark, sf0001):
    wh = star.fresh_warehouse(spark, "test_broken")
    load = star.refresh_star(spark, read_table(spark, sf0001, "trip_records"), wh)
    wh.publish({"rate_code_dim": wh.table("rate_code_dim").withColumn("rate_code_name", F.lit("JFK"))})
    with pytest.raises(Exception, match="labels_match_codes"):
        star.consistency_checks(load).collect()


def test_truncated_tables_can_be_loaded_again(spark, sf0001):
    wh = star.fresh_warehouse(spark, "test_truncate")
    rows = read_table(spark, sf0001, "trip_records")
    star.refresh_star(spark, rows, wh)
    star.publish_report(wh)
    wh.truncate((*TRIP_STAR.table_names, REPORT_TABLE))
    assert wh.table(REPORT_TABLE).count() == 0
    assert len(wh.table("datetime_dim").columns) == 13
    load = star.refresh_star(spark, rows, wh)
    assert wh.table("fact_table").count() == load.keyed().count()


def test_header_only_input_gives_empty_typed_tables(spark, sf0001):
    wh = star.fresh_warehouse(spark, "test_empty")
    rows = read_table(spark, sf0001, "trip_records").where(F.lit(False))
    star.refresh_star(spark, rows, wh)
    for t in TRIP_STAR.table_names:
        assert wh.table(t).count() == 0
    assert dict(wh.table("datetime_dim").dtypes)["tpep_pickup_datetime"] == "timestamp_ntz"


def test_dimension_timezone_independent(spark, sf0001):
    rows = read_table(spark, sf0001, "trip_records")
    base = prepare_trips(rows)
    from starforge.operators import build_dimension

    spec = TRIP_STAR.dimension("datetime_dim")
    utc = build_dimension(base, spec, "trip_id").toPandas()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        ny = build_dimension(base, spec, "trip_id").toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(ny, utc, key=["datetime_id"])


BLOCKS = [
    (star.surrogate_keys, "surrogate_keys", ["first_record_id"]),
    (star.parsed_timestamps, "parsed_timestamps", ["record_id"]),
    (star.trip_hours, "trip_hours", ["trip_id"]),
    (star.trip_days, "trip_days", ["trip_id"]),
    (star.trip_months, "trip_months", ["trip_id"]),
    (star.trip_years, "trip_years", ["trip_id"]),
    (star.trip_weekdays, "trip_weekdays", ["trip_id"]),
    (star.decoded_codes, "decoded_codes", ["code_list", "code"]),
]


@pytest.mark.parametrize("job,sql,key", BLOCKS, ids=[b[1] for b in BLOCKS])
def test_building_blocks_match_reference_sql(spark, odd, job, sql, key):
    got = job(spark, odd).toPandas()
    want = duck(odd).sql(reference_sql(sql)).df()
    assert_same_rows(got, want, key=key)


def test_create_tables_keeps_typed_empty_tables(spark):
    wh = star.fresh_warehouse(spark, "test_create")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TRIP_SCHEMA.fields)
    empty = spark.createDataFrame([], "trip_id bigint, " + ddl)
    tables = star.star_tables(empty)
    wh.create_tables({n: df.schema for n, df in tables.items()})
    layout = {n: [(c.name, c.dataType) for c in spark.catalog.listColumns(n, wh.database)] for n in tables}
    assert layout["fact_table"][0] == ("trip_id", "bigint")
    assert [c for c, _ in layout["datetime_dim"]][:3] == ["datetime_id", "tpep_pickup_datetime", "pick_hour"]
    assert dict(layout["datetime_dim"])["tpep_pickup_datetime"] == "timestamp_ntz"
    assert all(wh.table(n).count() == 0 for n in tables)
    wh.create_tables({n: df.schema for n, df in tables.items()})
    assert len(spark.catalog.listTables(wh.database)) == 8



def test_wkt_points_on_edge_values(spark):
    from starforge.functions import wkt_point

    # Made-up coordinates: negative zero, a missing latitude, and a value
    # needing all six decimals.
    rows = [(-0.0, 0.0), (-73.789012, None), (-73.789012, 40.647125), (0.0000004, -0.0000006)]
    df = spark.createDataFrame(rows, "lon double, lat double")
    got = [r.p for r in df.select(wkt_point("lon", "lat").alias("p")).collect()]
    assert got == ["POINT(0.000000 0.000000)", None, "POINT(-73.789012 40.647125)", "POINT(0.000000 -0.000001)"]


def test_publish_switches_nothing_when_one_write_fails(spark, sf0001):
    wh = star.fresh_warehouse(spark, "test_partial")
    rows = read_table(spark, sf0001, "trip_records")
    star.refresh_star(spark, rows, wh)
    before = {t: wh.table(t).count() for t in TRIP_STAR.table_names}
    tables = {t: wh.table(t).limit(3) for t in TRIP_STAR.table_names}
    # Made-up failure: one of the eight staged writes raises while running.
    tables["payment_type_dim"] = tables["payment_type_dim"].withColumn(
        "payment_type_name", F.raise_error(F.lit("made-up write failure")).cast("string")
    )
    with pytest.raises(Exception, match="made-up write failure"):
        wh.publish(tables)
    assert {t: wh.table(t).count() for t in TRIP_STAR.table_names} == before


def test_snapshot_history_rollback_and_expiry(spark):
    wh = star.fresh_warehouse(spark, "test_history")
    for n in (3, 5, 0):
        wh.publish({"a": spark.range(n), "b": spark.range(n).withColumn("extra", F.lit(n))})

    def history():
        rows = wh.snapshots().orderBy("table_name", "load_number").collect()
        return [(r.load_number, r.kept, r.is_current, r.row_count) for r in rows if r.table_name == "b"]

    assert history() == [(1, True, False, 3), (2, True, False, 5), (3, True, True, 0)]
    wh.rollback(1)
    assert (wh.table("a").count(), wh.table("b").count()) == (3, 3)
    assert len(wh.expire(keep=1)) == 2 and wh.expire(keep=1) == []
    assert history() == [(1, True, True, 3), (2, False, False, None), (3, True, False, 0)]
    with pytest.raises(ValueError):
        wh.rollback(2)
    assert wh.table("a").count() == 3


def test_a_failed_switch_puts_all_tables_back(spark, monkeypatch):
    warehouse = Warehouse(spark, f"switch_{uuid.uuid4().hex[:8]}")
    names = [f"t{k}" for k in range(8)]
    warehouse.publish({n: spark.range(3) for n in names})
    switch = Warehouse.switch

    def failing(self, table, path):
        if table == "t4" and "snapshot" in path and path not in old:
            raise OSError("made-up failure")
        switch(self, table, path)

    old = {warehouse.current_snapshot(n) for n in names}
    monkeypatch.setattr(Warehouse, "switch", failing)
    with pytest.raises(OSError, match="made-up"):
        warehouse.publish({n: spark.range(5) for n in names})
    assert {warehouse.table(n).count() for n in names} == {3}


def test_readers_see_a_load_with_other_columns(spark):
    warehouse = Warehouse(spark, f"columns_{uuid.uuid4().hex[:8]}")
    for load in (spark.range(3), spark.range(4).selectExpr("id", "id * 2 AS twice"), spark.range(2)):
        warehouse.publish({"t": load})
        assert warehouse.table("t").columns == load.columns
        assert sorted(warehouse.table("t").collect()) == sorted(load.collect())
