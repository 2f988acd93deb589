"""Dense areas against plain density clustering over all pairs of points."""

from __future__ import annotations

import random

import numpy as np
import pytest

from starforge.operators import density
from starforge.plans import models
from starforge.plans.reports import trips_of


def plain_areas(points: dict[tuple[int, int], int], radius: int, need: float) -> list[tuple]:
    """Cluster by looking at every pair."""
    places = np.array(sorted(points))
    weight = np.array([points[tuple(p)] for p in places.tolist()])
    near = ((places[:, None] - places[None]) ** 2).sum(axis=2) <= radius**2
    open_points = set(np.flatnonzero(near @ weight >= need).tolist())
    areas = []
    while open_points:
        area, edge = set(), {open_points.pop()}
        while edge:
            area |= edge
            edge = {q for p in edge for q in np.flatnonzero(near[p]).tolist() if q in open_points}
            open_points -= edge
        area = sorted(area)
        x, y = places[area].T.tolist()
        areas.append((-int(weight[area].sum()), min(zip(x, y)), len(area), min(x), max(x), min(y), max(y)))
    return [(k, -a[0], *a[2:]) for k, a in enumerate(sorted(areas), 1)]


def random_points(seed: int) -> dict[tuple[int, int], int]:
    rnd = random.Random(seed)
    points = {(rnd.randrange(-120, 120), rnd.randrange(-120, 120)): rnd.choice([1, 1, 1, 4]) for _ in range(700)}
    for k in range(120):  # a thin line, two separate heavy points at the exact radius, and one beyond it
        points[400 + 3 * k, k % 7] = 2
    return points | {(-900, -900): 50, (-894, -892): 50, (-905, -910): 50}


@pytest.mark.parametrize("seed, need", [(1, 12), (2, 7), (3, 16)])
def test_areas_match_plain_clustering(spark, monkeypatch, seed, need):
    points = random_points(seed)
    table = spark.createDataFrame([(*p, w) for p, w in points.items()], "x bigint, y bigint, weight bigint")
    want = plain_areas(points, 10, need)
    assert len(want) > 5
    assert [tuple(r) for r in density.dense_areas(table, 10, need, 1e-6).orderBy("area_id").collect()] == want
    if seed == 1:
        monkeypatch.setattr(density, "MOST_DISTANCES", 0)
        assert [tuple(r) for r in density.dense_areas(table.repartition(5, "y"), 10, 1, need / sum(points.values())).orderBy("area_id").collect()] == want


def test_both_ways_to_weigh_surroundings_agree():
    rnd = np.random.default_rng(3)
    around = np.unique(rnd.integers(-2500, 2500, (4000, 2)), axis=0)
    weight = rnd.integers(1, 9, len(around))
    own = around[(abs(around) < 350).all(axis=1)]
    by_distance = density.weights_by_distance(own, around, weight, 1000)
    assert len(own) > 10 and (by_distance == density.weights_by_sums(own, around, weight, 1000)).all()


def test_points_of_a_cell_are_near_and_far_cells_are_not():
    for radius in (1, 2, 3, 10, 999, 1000):
        side = density.cell_side(radius)
        assert 2 * (side - 1) ** 2 <= radius**2 < 2 * side**2
        assert {(0, 0), (0, 1), (-1, 1)} - set(density.near_cells(radius)) <= ({(-1, 1)} if radius == 1 else set())


def test_pickup_areas_match_plain_clustering(spark, sf0001):
    located = models.hotspot_points(trips_of(spark, sf0001)).collect()
    points: dict[tuple[int, int], int] = {}
    for lon, lat, trips in located:
        place = round(lon * 1e6), round(lat * 1e6)
        points[place] = points.get(place, 0) + int(trips)
    want = plain_areas(points, 1000, max(10, sum(points.values()) / 2000))
    got = models.pickup_density_clusters(spark, sf0001).orderBy("area_id").collect()
    assert [(r.area_id, r.trips, r.points) for r in got] == [w[:3] for w in want]
    assert [(r.min_lon, r.max_lon, r.min_lat, r.max_lat) for r in got] == [tuple(v / 1e6 for v in w[3:]) for w in want]


def test_no_points_give_no_areas(spark):
    none = spark.createDataFrame([], "x bigint, y bigint, weight bigint")
    assert density.dense_areas(none, 10, 1, 0.1).count() == 0
