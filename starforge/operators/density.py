"""Areas of any shape where weighted points lie densely (density clustering).

Points have whole-number coordinates.  They are sorted into square cells so small that
all points of a cell are near each other.  Most cells are then settled by sums alone;
points are compared one by one only where the sums leave it open, and cells are linked
through the outermost points of each.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starforge.session import ship_code, written_once

# Comparing a block's points with those around them takes a table of distances up to
# this many entries, and beyond it running sums over the whole square around the block.
MOST_DISTANCES = 1 << 26
DISTANCES_AT_ONCE = 1 << 20
# Points are compared in blocks of so many by so many cells.
BLOCK = 3


def cell_side(radius: int) -> int:
    """The widest cell whose points are all within ``radius`` of each other."""
    return math.isqrt(radius * radius // 2) + 1


def near_cells(radius: int) -> list[tuple[int, int]]:
    """Steps to the cells that can hold a point within ``radius`` of a cell's points."""
    gap = [max(0, (k - 1) * cell_side(radius) + 1) if k else 0 for k in range(3)]
    steps = range(-2, 3)
    return [(i, j) for i in steps for j in steps if gap[abs(i)] ** 2 + gap[abs(j)] ** 2 <= radius**2]


def weights_by_distance(own: np.ndarray, around: np.ndarray, weight: np.ndarray, radius: int) -> np.ndarray:
    """Per row (x, y) of ``own`` the weight of the points ``around`` within ``radius``."""
    out = np.zeros(len(own), np.int64)
    rows = max(1, DISTANCES_AT_ONCE // max(1, len(around)))
    for start in range(0, len(own), rows):
        apart = own[start : start + rows, None, :] - around[None, :, :]
        out[start : start + rows] = np.where((apart**2).sum(axis=2) <= radius**2, weight, 0).sum(axis=1)
    return out


def weights_by_sums(own: np.ndarray, around: np.ndarray, weight: np.ndarray, radius: int) -> np.ndarray:
    """The same from running sums along y: the circle is one stretch for each x.

    Its time and memory depend on the radius and the points of ``own``, not on how many
    points there are around.
    """
    corner = own.min(axis=0) - radius
    width, height = own.max(axis=0) + radius - corner + 1
    inside = ((around >= corner) & (around < corner + (width, height))).all(axis=1)
    sums = np.zeros((width, height + 1), np.int64)
    x, y = (around[inside] - corner).T
    np.add.at(sums, (x, y + 1), weight[inside])
    np.cumsum(sums, axis=1, out=sums)
    x, y = (own - corner).T
    out = np.zeros(len(own), np.int64)
    for step in range(-radius, radius + 1):
        reach = math.isqrt(radius**2 - step**2)
        out += sums[x + step, y + reach + 1] - sums[x + step, y - reach]
    return out


def _cell(radius: int) -> list[Column]:
    return [F.floor(F.col(c) / cell_side(radius)).cast("bigint").alias(f"cell_{c}") for c in ("x", "y")]


def _moved(steps: Iterable[tuple[int, int]]) -> Column:
    """Rows (to_x, to_y) for the cells that many steps away from a row's cell."""
    return F.inline(F.array(*(F.struct((F.col("cell_x") + i).alias("to_x"), (F.col("cell_y") + j).alias("to_y")) for i, j in steps)))


def dense_points(points: DataFrame, radius: int, least: float) -> DataFrame:
    """The rows of ``points`` (cell_x, cell_y, x, y, weight) with a weight of at least ``least``
    within ``radius``, their own included.

    At most 21 * total weight / ``least`` cells have that much in the cells around them.  Only
    these are broadcast.
    """
    ship_code(sys.modules[__name__])
    here = points.groupBy("cell_x", "cell_y").agg(F.sum("weight").alias("weight"))
    around = here.select("cell_x", "cell_y", "weight", _moved(near_cells(radius)))
    own = F.sum(F.when((F.col("cell_x") == F.col("to_x")) & (F.col("cell_y") == F.col("to_y")), F.col("weight")))
    cells = around.groupBy("to_x", "to_y").agg(F.sum("weight").alias("around"), own.alias("own"))
    cells = cells.where((F.col("around") >= least) & F.col("own").isNotNull())
    cells = written_once(cells.select(F.col("to_x").alias("cell_x"), F.col("to_y").alias("cell_y"), "own"), "crowded-cells")

    is_open = F.coalesce(F.col("own") < least, F.lit(False))
    marked = points.join(F.broadcast(cells), ["cell_x", "cell_y"], "left")
    blocks = cells.where(is_open).select(*(F.floor(F.col(f"cell_{c}") / BLOCK).alias(f"block_{c}") for c in "xy")).distinct()
    reached = F.array_distinct(F.array(*(
        F.struct(F.floor((F.col("cell_x") + i) / BLOCK).alias("block_x"), F.floor((F.col("cell_y") + j) / BLOCK).alias("block_y"))
        for i, j in near_cells(radius)
    )))
    compared = marked.select("x", "y", "weight", is_open.alias("is_open"), F.inline(reached)).join(F.broadcast(blocks), ["block_x", "block_y"])
    width = BLOCK * cell_side(radius)

    def crowded(block: tuple, group: pd.DataFrame) -> pd.DataFrame:
        places, weight = group[["x", "y"]].to_numpy(), group["weight"].to_numpy()
        mine = group["is_open"].to_numpy() & (places // width == block).all(axis=1)
        count = weights_by_distance if mine.sum() * len(places) <= MOST_DISTANCES else weights_by_sums
        mine[mine] = count(places[mine], places, weight, radius) >= least
        return group.loc[mine, ["x", "y", "weight"]]

    found = compared.groupBy("block_x", "block_y").applyInPandas(crowded, "x bigint, y bigint, weight bigint")
    settled = marked.where(F.col("own") >= least).select(*found.columns)
    return settled.unionByName(found).select(*_cell(radius), *found.columns)


def cell_links(dense: DataFrame, radius: int) -> DataFrame:
    """(cell_x, cell_y, to_x, to_y) for each two cells with points within ``radius``.

    Of two cells side by side, the rightmost point of each row of the left one and the leftmost
    of each row of the right one are enough to tell; of two cells in one column, likewise
    the top and bottom points.
    """
    edges = dense.select("cell_x", "cell_y", F.inline(F.array(
        F.struct(F.lit(True).alias("sideways"), F.col("y").alias("line"), F.col("x").alias("at")),
        F.struct(F.lit(False).alias("sideways"), F.col("x").alias("line"), F.col("y").alias("at")),
    ))).groupBy("cell_x", "cell_y", "sideways", "line").agg(F.min("at").alias("low"), F.max("at").alias("high"))
    edges = written_once(edges, "cell-edges")
    steps = near_cells(radius)
    ahead = [
        edges.where(F.col("sideways") == sideways).select("cell_x", "cell_y", "sideways", "line", "high", _moved(chosen))
        for sideways, chosen in ((True, [s for s in steps if s[0] > 0]), (False, [s for s in steps if s[0] == 0 and s[1] > 0]))
    ]
    other = edges.select(
        F.col("cell_x").alias("to_x"), F.col("cell_y").alias("to_y"), "sideways", F.col("line").alias("other_line"), "low"
    )
    across, along = F.col("low") - F.col("high"), F.col("other_line") - F.col("line")
    met = ahead[0].unionByName(ahead[1]).join(other, ["to_x", "to_y", "sideways"]).where(across * across + along * along <= radius**2)
    return met.select("cell_x", "cell_y", "to_x", "to_y").distinct()


def joined_groups(nodes: Iterable[tuple], links: Iterable[tuple[tuple, tuple]]) -> dict[tuple, tuple]:
    """Each node's group, named by one of its nodes."""
    above = {n: n for n in nodes}

    def top(n: tuple) -> tuple:
        while above[n] != n:
            above[n] = n = above[above[n]]
        return n

    for a, b in links:
        above[top(a)] = top(b)
    return {n: top(n) for n in above}


def dense_areas(points: DataFrame, radius: int, least: int, share: float) -> DataFrame:
    """Areas of dense points: area_id, weight, points, min_x, max_x, min_y and max_y.

    ``points`` has whole numbers x, y and weight, one row per place.  A point is dense if
    those within ``radius`` of it, itself included, weigh at least ``least`` and at least
    ``share`` of everything.  Dense points within ``radius`` of each other share an area.
    Areas are numbered from 1 by falling weight, ties by their smallest (x, y).

    At most 21 / ``share`` cells hold dense points, however many points there are.  Links
    between these few cells are followed on the driver; all else is spread over the cluster.
    """
    points = written_once(points.select(*_cell(radius), "x", "y", F.col("weight").cast("bigint").alias("weight")), "weighted-points")
    total = points.agg(F.sum("weight")).first()[0] or 0
    dense = written_once(dense_points(points, radius, max(least, total * share)), "dense-points")
    cells = [tuple(r) for r in dense.select("cell_x", "cell_y").distinct().collect()]
    groups = joined_groups(cells, ((tuple(r[:2]), tuple(r[2:])) for r in cell_links(dense, radius).collect()))
    numbers = {top: k for k, top in enumerate(sorted(set(groups.values())))}
    named = points.sparkSession.createDataFrame(
        [(*cell, numbers[top]) for cell, top in groups.items()], "cell_x bigint, cell_y bigint, area bigint"
    )
    areas = dense.join(F.broadcast(named), ["cell_x", "cell_y"]).groupBy("area").agg(
        F.sum("weight").alias("weight"), F.count("*").alias("points"), F.min(F.struct("x", "y")).alias("first"),
        *(end(c).alias(f"{name}_{c}") for c in ("x", "y") for name, end in (("min", F.min), ("max", F.max))),
    )
    place = F.row_number().over(Window.orderBy(F.desc("weight"), "first")).cast("bigint")
    return areas.select(place.alias("area_id"), "weight", "points", "min_x", "max_x", "min_y", "max_y")
