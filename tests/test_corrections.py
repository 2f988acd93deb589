"""Latest versions of rides, and rides that could be shared, against plain computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from starforge.plans import star
from starforge.plans.corrections import CORRECTED, corrected_trips, shareable_rides
from starforge.plans.trips import DATA_COLUMNS, typed_trip_rows
from starforge.sources import read_table


def test_latest_version_of_each_ride(spark, sf001):
    last: dict[tuple, int] = {}
    for r in typed_trip_rows(read_table(spark, sf001, "trip_records"), keep=("record_id",)).collect():
        last[tuple(r[1:])] = max(r.record_id, last.get(tuple(r[1:]), -1))
    rides: dict[tuple, list] = {}
    for trip in star.prepared_trips(spark, sf001).collect():
        ride = tuple(v for c, v in zip(DATA_COLUMNS, trip[1:]) if c not in CORRECTED)
        rides.setdefault(ride, []).append((last[tuple(trip[1:])], tuple(trip)))
    expected = {(*max(versions)[1], len(versions)) for versions in rides.values()}
    got = [tuple(r) for r in corrected_trips(spark, sf001).collect()]
    assert len(got) == len(expected) and set(got) == expected
    assert any(r[-1] > 1 for r in got)


def test_shareable_rides_match_all_pairs(spark):
    rnd = random.Random(5)
    start = dt.datetime(2024, 3, 9, 22, 0)
    rides = []
    for _ in range(400):
        pickup = None if rnd.random() < 0.05 else start + dt.timedelta(seconds=rnd.choice([300 * rnd.randrange(60), rnd.randrange(18000)]))
        lon = rnd.choice([-73.951, -73.955, -73.975, 0.0, None])
        rides.append((pickup, lon, 0.0 if lon == 0 else 40.755, rnd.choice([-73.985, -73.965]), 40.745))

    def cells(ride):
        if None in ride or ride[1] == 0:
            return None
        return tuple(round(x * 1e6) // 10_000 for x in ride[1:])

    want = Counter(), Counter()
    for i, a in enumerate(rides):
        hour = a[0].hour if a[0] else None
        want[0][hour] += 1
        want[1][hour] += cells(a) is not None and any(
            i != j and cells(a) == cells(b) and abs((a[0] - b[0]).total_seconds()) <= 300 for j, b in enumerate(rides)
        )
    columns = "tpep_pickup_datetime timestamp_ntz, pickup_longitude double, pickup_latitude double, dropoff_longitude double, dropoff_latitude double"
    got = {r.pick_hour: (r.rides, r.shareable_rides) for r in shareable_rides(spark.createDataFrame(rides, columns)).collect()}
    assert got == {hour: (n, want[1][hour]) for hour, n in want[0].items()}
    assert 0 < want[1].total() < want[0].total()
