"""Near-duplicate vectors, found through a flat proximity graph.

Vectors are compared within their label.  Each is placed in the two clusters nearest to
it.  The vectors of a cluster choose their neighbours by robust pruning: the nearest one
stays, and drops those that it is nearer to than the vector itself, and so on; a
few distant members take part, so that the graph can be crossed in few steps.  As clusters
overlap, the union of the neighbour lists is one connected graph per region.

A search walks from the clusters' medoids towards the query, keeping the best nodes seen, and then
expands from every node within range until no new one turns up.  Some queries of each
batch are also compared with every vector; should the walk have missed one of theirs, the
whole batch is.  Equal vectors are folded first, and pairs never leave the task
that finds them: it returns one row per vector with its number of links.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.components import smallest_reachable
from starforge.llm.tables import joined_by_unique, read_table, stored
from starforge.session import ship_code

# Vectors that the cluster centres are fitted on at most; all are placed, searched and audited.
FIT_ROWS = 20_000
REGION_ROWS = 32_768
CLUSTER_ROWS = 2048
SLICE_ROWS = 4096
# Neighbours kept of so many nearest and distant candidates, and how much nearer a neighbour must be to drop another.
DEGREE, NEAREST, DISTANT, SLACK = 24, 48, 16, 1.2
# Links that lead back to a vector at most.
BACKWARD = 12
# Best nodes kept during a walk; queries walking together; those of them that are audited.
BEAM, TOGETHER, AUDITED = 16, 512, 8

REGION = ["label", "width", "region", "block"]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: only finite components, and one that isn't zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit_rows(vectors: pd.Series) -> np.ndarray:
    """The vectors, all equally long, as rows of length one."""
    rows = np.array(vectors.tolist(), float)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square is too large or small
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def centres(points: np.ndarray, count: int, rounds: int = 6) -> np.ndarray:
    """Cluster centres by k-means; the same points give the same centres."""
    count = max(1, min(count, len(points)))
    found = points[np.random.default_rng(0).choice(len(points), count, replace=False)] if len(points) else np.zeros((1, 1))
    for _ in range(rounds if count > 1 else 0):
        nearest = two_nearest(points, found)[:, 0]
        sums, sizes = np.zeros_like(found), np.bincount(nearest, minlength=count)[:, None]
        np.add.at(sums, nearest, points)
        found = np.where(sizes > 0, sums / np.maximum(sizes, 1), found)
    return found


def two_nearest(points: np.ndarray, middles: np.ndarray) -> np.ndarray:
    """The places of each point's nearest centre and of the next; the latter is -1 if there is only one."""
    near = points @ middles.T - (middles**2).sum(axis=1) / 2
    first = near.argmax(axis=1)
    near[np.arange(len(points)), first] = -np.inf
    return np.stack([first, near.argmax(axis=1) if len(middles) > 1 else np.full(len(points), -1)], axis=1)


def pruned_neighbours(points: np.ndarray) -> list[np.ndarray]:
    """Each point's neighbours by robust pruning of its nearest and some distant points."""
    n, rng, lists = len(points), np.random.default_rng(0), []
    step = max(1, min(256, 2**23 // max(1, n)))
    for start in range(0, n, step):
        own = np.arange(start, min(start + step, n))
        near = points[own] @ points.T
        near[own - start, own] = -np.inf
        count = min(NEAREST, n)
        chosen = np.concatenate([np.argpartition(-near, count - 1, axis=1)[:, :count], rng.integers(0, n, (len(own), DISTANT))], axis=1)
        score = np.take_along_axis(near, chosen, axis=1)
        order = np.argsort(-score, axis=1)
        chosen, score = np.take_along_axis(chosen, order, axis=1), np.take_along_axis(score, order, axis=1)
        candidates, left, row = points[chosen], np.isfinite(score), np.arange(len(own))
        kept = np.full((len(own), DEGREE), -1)
        for k in range(DEGREE):
            pick, any_left = left.argmax(axis=1), left.any(axis=1)
            if not any_left.any():
                break
            kept[any_left, k] = chosen[row, pick][any_left]
            between = 2 - 2 * np.einsum("rcd,rd->rc", candidates, candidates[row, pick])
            left &= SLACK**2 * between > 2 - 2 * score
            left[row, pick] = False
        lists += [k[k >= 0] for k in kept]
    # Links also lead back, so that every point can be reached; the nearest ones do, where they are many.
    tails, heads = np.repeat(np.arange(n), [len(k) for k in lists]), np.concatenate(lists)
    order = np.lexsort((-np.einsum("pd,pd->p", points[tails], points[heads]), heads))
    tails, heads = tails[order], heads[order]
    first = np.searchsorted(heads, np.arange(n))
    back = np.arange(len(heads)) - first[heads] < BACKWARD
    ends = np.searchsorted(heads[back], np.arange(1, n))
    return [np.union1d(near, more) for near, more in zip(lists, np.split(tails[back], ends))]


def walk(points: np.ndarray, lists: np.ndarray, starts: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, point) pairs found with a cosine of at least ``least``.

    ``lists`` holds each point's neighbours, filled up with the point itself.
    """
    count, every = len(queries), np.arange(len(queries))
    seen = np.zeros((count, len(points)), bool)
    seen[:, starts] = True
    score = queries @ points[starts].T
    pairs = [np.stack([np.nonzero(score >= least)[0], starts[np.nonzero(score >= least)[1]]])]
    pool = np.broadcast_to(starts, score.shape)
    is_open = np.ones(score.shape, bool)
    while len(rows := every[is_open.any(axis=1)]):
        best = np.where(is_open[rows], score[rows], -np.inf).argmax(axis=1)
        is_open[rows, best] = False
        near = lists[pool[rows, best]]
        new = ~seen[rows[:, None], near]
        seen[rows[:, None], near] = True
        found = np.full((count, near.shape[1]), -np.inf)
        found[rows] = np.where(new, np.einsum("qnd,qd->qn", points[near], queries[rows]), -np.inf)
        q, k = np.nonzero(found[rows] >= least)
        pairs.append(np.stack([rows[q], near[q, k]]))
        nodes = np.zeros(found.shape, int)
        nodes[rows] = near
        pool, score = np.concatenate([pool, nodes], axis=1), np.concatenate([score, found], axis=1)
        is_open = np.concatenate([is_open, np.isfinite(found)], axis=1)
        top = np.argpartition(-score, min(BEAM, score.shape[1]) - 1, axis=1)[:, :BEAM]
        pool, score, is_open = (np.take_along_axis(x, top, axis=1) for x in (pool, score, is_open))
    frontier = [np.concatenate(pairs, axis=1)]
    while frontier:
        q, at = (ends := frontier.pop())[:, : 2**14]
        if ends.shape[1] > 2**14:
            frontier.append(ends[:, 2**14 :])
        near = lists[at]
        new = ~seen[q[:, None], near]
        reached = np.unique(np.repeat(q, new.sum(axis=1)) * len(points) + near[new])
        q, at = reached // len(points), reached % len(points)
        seen[q, at] = True
        within = np.einsum("pd,pd->p", points[at], queries[q]) >= least
        if within.any():
            pairs.append(np.stack([q[within], at[within]]))
            frontier.append(pairs[-1])
    q, at = np.concatenate(pairs, axis=1)
    # A neighbour may stand twice in a list, and then be noted twice.
    both = np.unique(q * len(points) + at)
    return both // len(points), both % len(points)


def compared(points: np.ndarray, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The same pairs by comparing each query with every point."""
    parts = [np.nonzero(queries[k : k + 64] @ points.T >= least) for k in range(0, len(queries), 64)]
    return np.concatenate([q + 64 * k for k, (q, _) in enumerate(parts)]), np.concatenate([at for _, at in parts])


def joined(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``root`` (the smallest known member of each one's group) after linking a to b."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]
    return root


def search(asked: pd.DataFrame, graph: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of the vectors ``asked`` to those of one block's ``graph``.

    Returns vec, links (equal vectors count each), low (the smallest vec it is linked
    to, directly or not, as far as seen here), and for audited ones the number that the walk
    found and the true one.
    """
    ids = np.unique(np.concatenate([asked["vec"], graph["vec"]]))
    own, nodes = np.searchsorted(ids, asked["vec"]), np.searchsorted(ids, graph["vec"])
    links, root = np.zeros(len(asked), np.int64), np.arange(len(ids))
    walked, true = np.zeros(len(asked), np.int64), np.zeros(len(asked), np.int64)
    if len(graph) and len(asked):
        points, queries, region = unit_rows(graph["embedding"]), unit_rows(asked["embedding"]), asked["region"].iloc[0]
        place = dict(zip(graph["vec"].tolist(), range(len(graph))))
        known = [[place[v] for v in near] for near in graph["near"]]
        width = max(1, max(map(len, known)))
        lists = np.array([near + [k] * (width - len(near)) for k, near in enumerate(known)])
        starts, copies = np.flatnonzero(graph["medoid"]), graph["copies"].to_numpy()

        def earlier(rows: pd.DataFrame) -> np.ndarray:
            # The other region that a vector lies in, if pairs count there.
            return np.array([min([r for r in both if 0 <= r < region], default=-1) for both in rows["regions"]])

        earlier_query, earlier_node = earlier(asked), earlier(graph)
        for start in range(0, len(asked), TOGETHER):
            batch = queries[start : start + TOGETHER]
            q, at = walk(points, lists, starts, batch, least)
            some = min(AUDITED, len(batch))
            checked = np.bincount(compared(points, batch[:some], least)[0], minlength=some)
            found = np.bincount(q, minlength=len(batch))[:some]
            true[start : start + some], walked[start : start + some] = checked, found
            if (found < checked).any():
                q, at = compared(points, batch, least)
            q = q + start
            counts = (own[q] != nodes[at]) & ((earlier_query[q] < 0) | (earlier_query[q] != earlier_node[at]))
            np.add.at(links, q[counts], copies[at[counts]])
            root = joined(root, own[q], nodes[at])
    rows = pd.DataFrame({"vec": ids[own], "links": links, "low": ids[root[own]], "walked": walked, "audited": true})
    others = np.setdiff1d(np.flatnonzero(root != np.arange(len(ids))), own)
    return pd.concat([rows, pd.DataFrame({"vec": ids[others], "low": ids[root[others]]})]).fillna(0).astype("int64")


def vector_links(distinct: DataFrame, least: float, region_rows: int = REGION_ROWS, cluster_rows: int = CLUSTER_ROWS) -> DataFrame:
    """Rows of ``search`` for all different vectors: label, width, embedding, vec and copies."""
    ship_code(sys.modules[__name__])
    total = distinct.count()
    chosen = F.pmod(F.xxhash64("vec"), F.lit(1 << 30)) < int(min(1.0, FIT_ROWS / max(1, total)) * (1 << 30))
    sample = distinct.where(chosen).select("width", "embedding").limit(2 * FIT_ROWS).toPandas()
    usual = sample["width"].mode().iloc[0] if len(sample) else 1
    fitted = unit_rows(sample["embedding"][sample["width"] == usual]) if len(sample) else np.zeros((0, 1))
    coarse, fine = centres(fitted, -(-total // region_rows)), centres(fitted, -(-total // cluster_rows))

    @F.pandas_udf("regions array<int>, clusters array<int>")
    def nearby(vectors: pd.Series) -> pd.DataFrame:
        # Vectors of other widths than the usual are cut or filled up to be placed.
        rows = np.array([np.resize(np.append(v[:usual], np.zeros(max(0, usual - len(v)))), usual) for v in vectors]).reshape(-1, usual)
        rows /= np.maximum(np.abs(rows).max(axis=1, keepdims=True), 1e-300)
        rows /= np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-300)
        return pd.DataFrame({"regions": list(two_nearest(rows, coarse)), "clusters": list(two_nearest(rows, fine))})

    placed = distinct.withColumn("place", nearby("embedding")).select("*", "place.regions", "place.clusters").drop("place")
    placed = stored(placed.withColumn("region", F.explode(F.filter("regions", lambda r: r >= 0))), "placed-vectors")
    sizes = placed.groupBy("label", "width", "region").agg(F.count("*").alias("found"))
    sizes = sizes.withColumns({"blocks": F.ceil(F.col("found") / (2 * region_rows)), "slices": F.ceil(F.col("found") / SLICE_ROWS)})
    members = joined_by_unique(placed, stored(sizes, "region-sizes"), ["label", "width", "region"], "found")
    dealt = F.xxhash64(F.lit("dealt"), "vec")
    members = stored(members.withColumns({"block": F.pmod(dealt, "blocks"), "slice": F.pmod(F.shiftright(dealt, 20), "slices")}), "region-members")

    def neighbours(rows: pd.DataFrame) -> pd.DataFrame:
        points, ids = unit_rows(rows["embedding"]), rows["vec"].to_numpy()
        rows["near"] = [ids[near] for near in pruned_neighbours(points)]
        rows["medoid"] = np.arange(len(rows)) == (points @ points.mean(axis=0)).argmax()
        return rows[[*REGION, "slices", "vec", "copies", "regions", "embedding", "near", "medoid"]]

    lists = members.withColumn("cluster", F.explode(F.filter("clusters", lambda c: c >= 0))).groupBy(*REGION, "cluster").applyInPandas(
        neighbours,
        f"label {members.schema['label'].dataType.simpleString()}, width int, region int, block bigint, slices bigint, vec bigint,"
        " copies bigint, regions array<int>, embedding array<double>, near array<bigint>, medoid boolean",
    )
    one = {c: F.first(c).alias(c) for c in ("slices", "copies", "regions", "embedding")}
    graph = lists.groupBy(*REGION, "vec").agg(*one.values(), F.array_distinct(F.flatten(F.collect_list("near"))).alias("near"), F.max("medoid").alias("medoid"))
    graph = graph.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1)))
    asked = members.withColumn("block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1)))
    return asked.groupBy(*REGION, "slice").cogroup(graph.groupBy(*REGION, "slice")).applyInPandas(
        lambda a, g: search(a, g, least), "vec bigint, links bigint, low bigint, walked bigint, audited bigint"
    )


def near_duplicates(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Vectors of one label with a cosine of at least ``least``, linked into groups.

    ``vectors`` has vec_id, embedding and label.  Returns vec_id, n_links (vectors linked
    directly), component_id (the smallest vec_id of the group) and kept (whether it is the
    row's own).  Vectors that are null or zero or hold a null or non-finite component, and
    those without label, link with nothing; nor do vectors of unequal length.  Rows
    that share a vec_id are each returned; their groups count as one.  An empty table gives an
    empty result; other columns are ignored.
    """
    rows = vectors.select("vec_id", "label", F.col("embedding").cast("array<double>").alias("embedding")).withColumn("width", F.size("embedding"))
    can_link = F.col("label").isNotNull() & usable(F.col("embedding"))
    rows = stored(rows.withColumn("can_link", can_link), "vectors")
    distinct = stored(
        rows.where("can_link").groupBy("label", "width", "embedding").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies")), "distinct-vectors"
    )
    found = stored(vector_links(distinct, least), "vector-links")
    groups = smallest_reachable(found.where("low < vec").select(F.col("vec").alias("high"), "low"))
    links = found.groupBy("vec").agg(F.sum("links").alias("links")).join(groups, F.col("vec") == F.col("node"), "left")
    known = distinct.join(links.select("vec", "links", F.coalesce("smallest", "vec").alias("component_id")), "vec")
    linked = joined_by_unique(rows.where("can_link"), stored(known, "linked-vectors"), ["label", "width", "embedding"], "copies").select(
        "vec_id", (F.col("links") + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    alone = rows.where("not can_link").select("vec_id", F.lit(0).cast("bigint").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def embedding_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all vectors of the table ``embeddings``."""
    return near_duplicates(read_table(spark, tables_dir, "embeddings"))
