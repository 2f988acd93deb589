"""The history of corrected fares and the points of any period, against plain computations."""

from __future__ import annotations

import random

from starforge.plans.corrections import corrected_trips
from starforge.plans.fare_history import HISTORY_TABLE, extend_history, version_periods
from starforge.plans.periods import distinct_points_any_period, points_by_period
from starforge.plans.star import fresh_warehouse
from starforge.plans.reports import trips_of
from starforge.sources import read_table


def plain_periods(rows: list[tuple]) -> set[tuple]:
    trips, periods = {}, {}
    for record, ride, *version in sorted(rows, key=lambda r: r[0]):
        trip = trips.setdefault((ride, *version), len(trips))
        own = periods.setdefault(ride, [])
        if not own or own[-1][2] != trip:
            own.append([record, None, trip, *version])
            if len(own) > 1:
                own[-2][1] = record
    return {(min(p[2] for p in own), *p) for own in periods.values() for p in own}


def test_history_is_the_same_however_rows_are_delivered(spark):
    rnd = random.Random(8)
    # Made-up rides 0 to 39 (and a null one); ride 0 has a third of all rows, far apart.
    rides = [0] * 20 + [None, *range(1, 40)]
    rows = [(k * 9001, rnd.choice(rides), rnd.choice([None, 0.0, 1.5]), rnd.choice([9.0, 9.0, 9.0, None])) for k in range(400)]
    for cuts in ([], [1, 150, 151, 390]):
        warehouse = fresh_warehouse(spark, "history_test")
        for a, b in zip([0, *cuts], [*cuts, len(rows)]):
            part = spark.createDataFrame(rows[a:b], "record_id bigint, VendorID bigint, tip_amount double, total_amount double")
            extend_history(spark, part, warehouse)
        assert extend_history(spark, part, warehouse) == 0  # sent twice
        got = [tuple(r) for r in version_periods(warehouse.table(HISTORY_TABLE)).collect()]
        assert len(got) == len(set(got)) and set(got) == plain_periods(rows)


def test_open_periods_are_the_corrected_trips(spark, sf0001):
    rows = read_table(spark, sf0001, "trip_records")
    end = rows.selectExpr("percentile_approx(record_id, 0.6)").first()[0]
    warehouse = fresh_warehouse(spark, "history_test")
    for part in (rows.where(f"record_id <= {end}"), rows.where(f"record_id > {end}")):
        extend_history(spark, part, warehouse)
    periods = version_periods(warehouse.table(HISTORY_TABLE))
    current = {tuple(r) for r in periods.where("valid_to is null").select("trip_id", "tip_amount", "total_amount").collect()}
    assert current == {tuple(r) for r in corrected_trips(spark, sf0001).select("trip_id", "tip_amount", "total_amount").collect()}
    assert periods.where("valid_to is not null").count() > 0


def test_no_rows_give_an_empty_history(spark, sf0001):
    warehouse = fresh_warehouse(spark, "history_test")
    rows = read_table(spark, sf0001, "trip_records")
    assert extend_history(spark, rows.limit(0), warehouse) == 0
    assert version_periods(warehouse.table(HISTORY_TABLE)).count() == 0
    assert extend_history(spark, rows.limit(3), warehouse) > 0
    assert warehouse.table(HISTORY_TABLE).selectExpr("min(trip_id)").first()[0] == 0


def test_points_of_every_period(spark, sf0001):
    by_day: dict = {}
    for r in trips_of(spark, sf0001).select("tpep_pickup_datetime", "pickup_longitude", "pickup_latitude").collect():
        if None not in tuple(r):
            by_day.setdefault(r[0].date(), []).append(tuple(r[1:]))
    got = {(r.first_day, r.last_day): (r.trips, r.distinct_points) for r in distinct_points_any_period(spark, sf0001).collect()}
    days = sorted(by_day)
    assert len(got) == len(days) * (len(days) + 1) // 2
    for k, first in enumerate(days):
        trips, points = 0, set()
        for last in days[k:]:
            trips += len(by_day[last])
            points.update(by_day[last])
            assert got[first, last][0] == trips
            assert abs(got[first, last][1] - len(points)) <= 0.05 * len(points)


def test_no_days_give_no_periods(spark):
    assert points_by_period(spark.createDataFrame([], "day date, trips bigint, points binary")).count() == 0
