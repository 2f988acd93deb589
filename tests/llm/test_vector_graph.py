"""Near-duplicate vectors against a comparison of all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from starforge.llm import vector_graph
from starforge.llm.tables import stored

VECTORS = "vec_id bigint, embedding array<double>, label int, vec string"


def _rows() -> list[tuple]:
    rng, rows = np.random.default_rng(8), []
    for group in range(150):
        middle = rng.normal(size=12)
        rows += [(middle + rng.normal(size=12) * 0.12).tolist() for _ in range(1 + (group % 9) ** 2 // 8)]
    rows += [rows[3], rows[3], [x * 1e200 for x in rows[5]], [x * 1e-200 for x in rows[5]]]
    order = rng.permutation(len(rows))
    found = [(int(k), rows[i], int(k % 4 == 0), "x") for k, i in enumerate(order)]
    odd = [None, [], [0.0] * 12, [1.0, None], [float("nan")] * 12, [float("inf")] * 12, [1.0, 2.0], [2.0, 4.0]]
    return [*found, *((5000 + k, v, 1, "x") for k, v in enumerate(odd)), (6000, rows[0], None, "x"), (6001, rows[0], None, "x")]


def _plain(rows: list[tuple], least: float) -> dict[int, tuple[int, int]]:
    usable = {k: np.array(v) / np.abs(v).max() for k, v, label, _ in rows if label is not None and v and None not in v and np.isfinite(v).all() and any(v)}
    labels = {r[0]: r[2] for r in rows}
    near = {k: [] for k in labels}
    for a, x in usable.items():
        near[a] = [b for b, y in usable.items() if a != b and labels[a] == labels[b] and len(x) == len(y) and x @ y >= least * np.linalg.norm(x) * np.linalg.norm(y)]
    smallest = {k: k for k in labels}
    for _ in labels:
        smallest = {k: min([s, *(smallest[b] for b in near[k])]) for k, s in smallest.items()}
    return {k: (len(near[k]), smallest[k]) for k in labels}


def test_links_equal_all_pairs(spark):
    rows = _rows()
    found = vector_graph.near_duplicates(spark.createDataFrame(rows, VECTORS)).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == _plain(rows, 0.98)
    assert len(found) == len(rows) and all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert vector_graph.near_duplicates(spark.createDataFrame([], VECTORS)).count() == 0


def test_many_regions_and_clusters_find_nearly_all(spark):
    rows = [r for r in _rows() if r[0] < 5000]
    df = spark.createDataFrame(rows, VECTORS).selectExpr("label", "12 width", "embedding", "vec_id vec", "1L copies")
    found = vector_graph.vector_links(stored(df, "test-vectors"), 0.98, region_rows=60, cluster_rows=20).groupBy("vec").sum("links").collect()
    true = {k: n for k, (n, _) in _plain(rows, 0.98).items()}
    assert all(n <= true[k] for k, n in found) and sum(n for _, n in found) >= 0.95 * sum(true.values())


@pytest.mark.parametrize("size", [1, 30, 3000])
def test_walk_finds_what_a_comparison_finds(size):
    rng = np.random.default_rng(2)
    points = np.repeat(rng.normal(size=(-(-size // 6), 16)), 6, axis=0)[:size] + rng.normal(size=(size, 16)) * 0.08
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    near = vector_graph.pruned_neighbours(points)
    width = max(1, max(map(len, near)))
    lists = np.array([[*k, *[place] * (width - len(k))] for place, k in enumerate(near)])
    walked = set(zip(*vector_graph.walk(points, lists, np.array([0]), points[:400], 0.98)))
    true = set(zip(*vector_graph.compared(points, points[:400], 0.98)))
    assert walked <= true and len(walked) >= 0.95 * len(true)
