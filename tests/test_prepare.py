"""Trip preparation: parsing, de-duplication and dense ids in receive order."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starforge.operators import dense_index
from starforge.plans import star
from starforge.plans.oracles import reference_sql
from starforge.plans.trips import DATA_COLUMNS, prepare_trips
from starforge.sources import read_table
from tests.compare import assert_same_rows
from tests.conftest import duck


def test_prepared_trips_match_reference_sql(spark, sf001):
    got = star.prepared_trips(spark, sf001).toPandas()
    want = duck(sf001).sql(reference_sql("prepared_trips")).df()
    assert_same_rows(got, want, key=["trip_id"])
    assert sorted(got.trip_id) == list(range(len(got)))


def test_ids_do_not_depend_on_range_width(spark, sf001, monkeypatch):
    rows = read_table(spark, sf001, "trip_records")
    one = prepare_trips(rows).toPandas()
    monkeypatch.setattr(dense_index, "__defaults__", (10,))
    many = prepare_trips(rows).toPandas()
    assert_same_rows(many, one, key=["trip_id"])


def test_ids_do_not_depend_on_split_size_or_row_order(spark, sf001):
    rows = read_table(spark, sf001, "trip_records")
    base = prepare_trips(rows).toPandas()
    shuffled = rows.repartition(13, F.rand(7))
    again = prepare_trips(shuffled).toPandas()
    assert_same_rows(again, base, key=["trip_id"])


def test_trips_are_deduplicated_once(spark, sf001):
    keyed = prepare_trips(spark.read.parquet(f"{sf001}/trip_records.parquet"))
    keyed.collect()
    plan = keyed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    assert plan.count("ReusedExchange") == 1, plan


def test_golden_rows(spark):
    # Twelve made-up rows: exact copies, a copy with nulls, a copy equal only
    # after typing, leap day, DST gap, year boundary and unknown codes.
    cols = ["record_id", *DATA_COLUMNS]
    r = [
        (1, 1, "2016-03-01 08:05:00", "2016-03-01 08:20:00", 1, 2.5, -73.98, 40.76, 1, "N", -74.0, 40.74, 1, 10.0, 0.5, 0.5, 2.0, 0.0, 0.3, 13.3, None),
        (2, 2, "2016-03-06 23:50:00", "2016-03-07 00:25:00", 2, 17.2, -73.78, 40.64, 2, "N", -73.97, 40.75, 2, 52.0, 0.0, 0.5, 0.0, 5.5, 0.3, 58.3, None),
        (3, 1, "2016-03-01 08:05:00", "2016-03-01 08:20:00", 1, 2.5, -73.98, 40.76, 1, "N", -74.0, 40.74, 1, 10.0, 0.5, 0.5, 2.0, 0.0, 0.3, 13.3, None),
        (4, 2, "2015-12-31 23:55:00", "2016-01-01 00:30:00", 4, 15.0, -73.99, 40.75, 3, "Y", -74.18, 40.69, 3, 60.0, 0.5, 0.0, 0.0, 10.0, 0.3, 70.8, None),
        (5, 1, "2016-02-29 12:00:00", "2016-02-29 13:00:00", 3, 22.0, -73.95, 40.78, 4, "N", -73.76, 41.03, 4, 80.0, 0.0, 0.5, 0.0, 0.0, 0.3, 80.8, None),
        (6, 1, "2016-03-13 02:30:00", "2016-03-13 03:10:00", 1, 6.0, -73.96, 40.71, 5, "N", -73.92, 40.77, 5, 25.0, 0.0, 0.0, 0.0, 0.0, 0.3, 25.3, None),
        (7, 2, "2016-03-02 10:00:00", "2016-03-02 10:00:00", None, 0.0, 0.0, 0.0, 99, None, 0.0, 0.0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None),
        (8, 2, "2016-03-02 10:00:00", "2016-03-02 10:00:00", None, 0.0, 0.0, 0.0, 99, None, 0.0, 0.0, 0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, None),
        (9, 2, "2016-03-05 18:00:00", "2016-03-05 17:45:00", 6, 1.0, -73.99, 40.73, 6, "N", -73.98, 40.72, 6, -6.0, 0.0, -0.5, 0.0, 0.0, -0.3, -6.8, None),
        (10, 1, "2016-03-01 08:05:00", "2016-03-01 08:20:00", 1, 2.5, -73.98, 40.76, 1, "N", -74.0, 40.74, 1, 10.0, 0.5, 0.5, 3.0, 0.0, 0.3, 13.3, None),
        (11, 2, "2016-03-06 23:50:00", "2016-03-07 00:25:00", 2, 17.20, -73.78, 40.64, 2, "N", -73.97, 40.75, 2, 52.00, 0.0, 0.5, 0.0, 5.5, 0.3, 58.3, None),
        (12, 1, "2016-03-04 06:15:00", None, 1, 3.0, -73.94, 40.8, None, "N", None, None, None, 12.0, 0.0, 0.5, 0.0, 0.0, 0.3, 12.8, None),
    ]
    schema = (
        "record_id bigint, VendorID bigint, tpep_pickup_datetime string, tpep_dropoff_datetime string, "
        "passenger_count bigint, trip_distance double, pickup_longitude double, pickup_latitude double, "
        "RatecodeID bigint, store_and_fwd_flag string, dropoff_longitude double, dropoff_latitude double, "
        "payment_type bigint, fare_amount double, extra double, mta_tax double, tip_amount double, "
        "tolls_amount double, improvement_surcharge double, total_amount double, congestion_surcharge double"
    )
    rows = spark.createDataFrame(r, schema).select(*cols)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        keyed = prepare_trips(rows)
        from starforge.operators import build_dimension
        from starforge.plans.trips import TRIP_STAR

        dt_dim = build_dimension(keyed, TRIP_STAR.dimension("datetime_dim"), "trip_id").orderBy("datetime_id").collect()
        rate = build_dimension(keyed, TRIP_STAR.dimension("rate_code_dim"), "trip_id").orderBy("rate_code_id").collect()
        pay = build_dimension(keyed, TRIP_STAR.dimension("payment_type_dim"), "trip_id").orderBy("payment_type_id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [r.datetime_id for r in dt_dim] == list(range(9))
    parts = [(r.pick_hour, r.pick_day, r.pick_month, r.pick_year, r.pick_weekday) for r in dt_dim]
    assert parts == [
        (8, 1, 3, 2016, 1),
        (23, 6, 3, 2016, 6),
        (23, 31, 12, 2015, 3),
        (12, 29, 2, 2016, 0),
        (2, 13, 3, 2016, 6),
        (10, 2, 3, 2016, 2),
        (18, 5, 3, 2016, 5),
        (8, 1, 3, 2016, 1),
        (6, 4, 3, 2016, 4),
    ]
    drops = [(r.drop_hour, r.drop_day, r.drop_month, r.drop_year, r.drop_weekday) for r in dt_dim]
    assert drops[1] == (0, 7, 3, 2016, 0)
    assert drops[4] == (3, 13, 3, 2016, 6)
    assert drops[8] == (None, None, None, None, None)
    assert dt_dim[4].tpep_pickup_datetime == dt.datetime(2016, 3, 13, 2, 30)
    assert [r.rate_code_name for r in rate] == [
        "Standard rate", "JFK", "Newark", "Nassau or Westchester", "Negotiated fare", None, "Group ride", "Standard rate", None,
    ]
    assert [r.payment_type_name for r in pay] == [
        "Credit card", "Cash", "No charge", "Dispute", "Unknown", None, "Voided trip", "Credit card", None,
    ]


def test_unparseable_timestamp_fails(spark):
    rows = spark.createDataFrame(
        [(1, "2024-01-02 03:04:05"), (2, "not recorded")], "record_id bigint, tpep_pickup_datetime string"
    )
    with pytest.raises(Exception, match="unparseable timestamp|CANNOT_PARSE_TIMESTAMP"):
        prepare_trips(rows).collect()


def test_copies_sum_to_rows(spark, sf001):
    copies = star.trip_copies(spark, sf001)
    total = read_table(spark, sf001, "trip_records").count()
    agg = copies.agg(F.sum("copies").alias("s"), F.count(F.lit(1)).alias("n")).first()
    assert agg.s == total
    assert agg.n == star.prepared_trips(spark, sf001).count()
