"""Waits, rides under way and cell importance against plain computations."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from starforge.operators.timeline import counts_over_time, next_event
from starforge.plans import rides

RIDES = (
    "trip_id bigint, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz,"
    " pickup_longitude double, pickup_latitude double, dropoff_longitude double, dropoff_latitude double"
)


def _rides(count: int = 500) -> list[tuple]:
    rnd, start = random.Random(4), dt.datetime(2024, 3, 9, 22, 0)
    out = []
    for k in range(count):
        pickup = None if rnd.random() < 0.03 else start + dt.timedelta(seconds=rnd.choice([60 * rnd.randrange(200), rnd.randrange(40_000)]))
        dropoff = None if rnd.random() < 0.03 else (pickup or start) + dt.timedelta(seconds=rnd.choice([0, 59, 60, 900, -300, rnd.randrange(9000)]))
        points = []
        for _ in range(2):
            lon = rnd.choice([-73.951, -73.955, -73.975, -73.985, 0.0, None])
            points += [lon, 0.0 if lon == 0 else rnd.choice([40.755, 40.755, None, 40.765])]
        out.append((k, pickup, dropoff, *points))
    out[0] = (0, start - dt.timedelta(days=20), start, *out[0][3:])  # a ride of many days
    return out


def _cell(lon: float | None, lat: float | None) -> tuple | None:
    return None if lon is None or lat is None or lon == lat == 0 else tuple(round(x * 1e6) // 10_000 for x in (lon, lat))


def test_waits_match_a_search_over_all_pickups(spark):
    data = _rides()
    want = {}
    for k, _, end, *points in data:
        cell = _cell(*points[2:])
        if end and cell:
            after = [(p, j) for j, p, _, lon, lat, *_ in data if j != k and p and p >= end and _cell(lon, lat) == cell]
            at, other = min(after, default=(None, None))
            want[k] = (*cell, other, int((at - end).total_seconds()) if at else None)
    got = {r.trip_id: tuple(r)[1:] for r in rides.waits_for_pickup(spark.createDataFrame(data, RIDES)).collect()}
    assert got == want
    assert any(v[2] is None for v in want.values()) and any(v[3] == 0 for v in want.values())


def test_next_event_looks_beyond_its_slot(spark):
    rows = [("a", 5, None, -1), ("a", 5, 7, None), ("a", 5, None, 8), ("a", 1005, 3, None), ("b", 6, 1, None), ("b", 7, None, -1)]
    found = next_event(spark.createDataFrame(rows, "g string, at bigint, event bigint, least bigint"), ["g"], slot_width=10)
    assert sorted((r.g, r["least"], r.next_at, r.next_event) for r in found.collect()) == [("a", -1, 5, 7), ("a", 8, 1005, 3), ("b", -1, None, None)]


def test_rides_under_way_match_a_count_per_minute(spark):
    data, want = _rides(), Counter()
    for _, start, end, *_ in data:
        if start and end:
            minute = start.replace(second=0) + dt.timedelta(minutes=start.second > 0)
            while minute < end:
                want[minute] += 1
                minute += dt.timedelta(minutes=1)
    got = {r.minute_start: r.under_way for r in rides.rides_per_minute(spark.createDataFrame(data, RIDES)).collect()}
    assert got == want
    spans = spark.createDataFrame([(-7, 25), (-7, -5), (3, 3), (9, 4), (40, 41)], "start bigint, end bigint")
    assert {r.point: r.under_way for r in counts_over_time(spans, range_points=4).collect()} == {**{k: 1 for k in range(-5, 25)}, -7: 2, -6: 2, 40: 1}


def test_importance_solves_its_equation(spark):
    data = _rides(200) + [(900, None, None, -73.5, 40.5, -73.4, 40.4)]  # no ride leaves the last cell
    flows = Counter((_cell(*r[3:5]), _cell(*r[5:])) for r in data if _cell(*r[3:5]) and _cell(*r[5:]))
    cells = sorted({c for pair in flows for c in pair})
    n, place = len(cells), {c: k for k, c in enumerate(cells)}
    out, into = Counter(), Counter()
    for (a, b), rides_of in flows.items():
        out[a] += rides_of
        into[b] += rides_of
    step = np.zeros((n, n))
    for (a, b), rides_of in flows.items():
        step[place[b], place[a]] += rides_of / out[a]
    for c in cells:
        if not out[c]:
            step[:, place[c]] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * step, np.full(n, 0.15 / n))
    got = rides.cell_importance(spark.createDataFrame(data, RIDES)).collect()
    assert {(r.cell_lon, r.cell_lat): (r.rides_in, r.rides_out) for r in got} == {c: (into[c], out[c]) for c in cells}
    assert sum(r.importance for r in got) == pytest.approx(1)
    for r in got:
        assert r.importance == pytest.approx(exact[place[r.cell_lon, r.cell_lat]], rel=1e-3)


def test_no_rides_give_no_rows(spark):
    none = spark.createDataFrame([], RIDES)
    for job in (rides.waits_for_pickup, rides.rides_per_minute, rides.cell_importance):
        assert job(none).count() == 0
