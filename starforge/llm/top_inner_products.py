"""Exact top-k search by inner product, block by block.

Vectors are turned into small integers, so that scores are exact.  The vectors
are dealt into bins, and each bin into blocks of neighbouring ids with a forward
index (the block's matrix) and, per component, its largest and smallest value.
For a query these give an upper bound on every score in the block.  Blocks are
visited by falling bound until it is below the query's k-th best score so far;
what is left cannot hold a better one.  Queries, too, come in groups, and every
group meets every bin in a task of its own.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starforge.llm.tables import read_table, stored
from starforge.session import ship_code

# Rows of a bin or of a group of queries at most; few rows still fill LEAST_BINS tasks.
BIN_ROWS = 65_536
LEAST_BINS = 32
BLOCK_ROWS = 256
SCALE = 64


def whole_components(vector: Column) -> Column:
    """floor(64 x) of each component; null for a vector that is null or holds a
    null, infinite or not-a-number component, or one whose multiple is infinite."""
    doubles = vector.cast("array<double>")
    usable = F.forall(doubles, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * SCALE) < float("inf")))
    return F.when(usable, F.transform(doubles, lambda x: F.floor(x * SCALE).cast("double")))


def _matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[: len(vector)] = vector
    return out


def best_of_bin(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int) -> pd.DataFrame:
    """The k best of a bin's vectors for each query, ties to the smaller id; ``place``
    is the query's among ``queries``.

    A score and the vector's place are held as one whole number, score * n +
    (n - 1 - place), so that ordering these orders both.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors, n = ids[order], vectors[order], len(ids)
    largest = np.abs(queries).sum(axis=1).max(initial=0) * np.abs(vectors).max(initial=0)
    if small := largest < 2.0**53 and largest * n < 2.0**62:
        none, kind = np.iinfo(np.int64).min, np.int64
    else:  # Python's whole numbers, slower but of any size
        none, kind = -(10**700), object
        queries, vectors = (np.array([[int(x) for x in row] for row in m], object).reshape(m.shape) for m in (queries, vectors))

    def ordered(scores: np.ndarray, places: np.ndarray | int) -> np.ndarray:
        return (scores.astype(np.int64) if small else np.clip(scores, -(2**63), 2**63 - 1)) * n + (n - 1 - places)

    starts = np.arange(0, n, BLOCK_ROWS)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = ordered(np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T, 0)
    best = np.full((len(queries), k), none, kind)
    visits = np.argsort(-bounds, axis=1)
    every = np.arange(len(queries))
    for block_of in visits.T:
        reachable = bounds[every, block_of] > best.min(axis=1)
        if not reachable.any():
            break
        for block in np.unique(block_of[reachable]):
            rows = np.flatnonzero(reachable & (block_of == block))
            places = np.arange(starts[block], min(starts[block] + BLOCK_ROWS, n))
            found = ordered(queries[rows] @ vectors[places].T, places)
            found[query_ids[rows, None] == ids[places]] = none
            pool = np.concatenate([best[rows], found], axis=1)
            best[rows] = (np.partition(pool, -k, axis=1) if small else np.sort(pool, axis=1))[:, -k:]
    taken = best > none
    scores, places = best[taken] // n, n - 1 - (best[taken] % n).astype(np.int64)
    return pd.DataFrame({
        "place": np.repeat(every, k)[taken.ravel()],
        "query_id": np.repeat(query_ids, k)[taken.ravel()],
        "vec_id": ids[places],
        "score": scores.astype(np.int64),
    })


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The k vectors with the highest inner product for each query.

    Both tables have vec_id and embedding.  Returns query_id, rank (from 1),
    vec_id and score, ties ranked by vec_id; a query with fewer than k candidates
    gets them all.  Queries that share an id are each answered in full, and vectors that
    share one are each ranked.  Rows with the query's own id are no candidates.  Vectors that
    are null or hold a null or non-finite component take no part.  Vectors of
    unequal length are compared as if filled up with zeros.  Scores beyond the
    range of a long count as its nearest end, and so as ties.
    """
    ship_code(sys.modules[__name__])
    whole = whole_components(F.col("embedding")).alias("whole")
    searched = stored(vectors.select("vec_id", whole).where("whole is not null"), "whole-vectors")
    asked = stored(queries.select("vec_id", whole).where("whole is not null").withColumn("query", F.monotonically_increasing_id()), "whole-queries")
    rows, questions = searched.count(), asked.count()
    bins, groups = max(LEAST_BINS, -(-rows // BIN_ROWS)), max(1, -(-questions // BIN_ROWS))

    def dealt(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
        )

    def search(asked: pd.DataFrame, searched: pd.DataFrame) -> pd.DataFrame:
        if asked.empty or searched.empty:
            return pd.DataFrame({"query": [], "query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(asked["whole"].map(len).max(), searched["whole"].map(len).max(), 1)
        best = best_of_bin(
            asked["vec_id"].to_numpy(), _matrix(asked["whole"], width), searched["vec_id"].to_numpy(), _matrix(searched["whole"], width), k
        )
        return best.assign(query=asked["query"].to_numpy()[best["place"]])[["query", "query_id", "vec_id", "score"]]

    found = (
        dealt(asked, "group", groups, "bin", bins)
        .groupBy("group", "bin")
        .cogroup(dealt(searched, "bin", bins, "group", groups).groupBy("group", "bin"))
        .applyInPandas(search, "query bigint, query_id bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best matches, among all vectors, of each vector whose id is divisible by 20."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return top_matches(vectors, vectors.where("vec_id % 20 = 0"))
