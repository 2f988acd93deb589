"""Learned models over the distinct trips: pickup hotspots (k-means), dense pickup areas, tip
probability (logistic regression), metered fare (linear regression) and
fare anomalies (robust residuals of the fare model).

Features are built with built-in column expressions and assembled into
vectors; training and scoring are Spark MLlib jobs, so they spread over the
cluster like any other plan.  Held-out trips are those whose trip_id is a
multiple of five.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.functions import hour_of_day, in_service_box, is_zero_point, weekday_monday0
from starforge.operators.density import dense_areas
from starforge.plans import quality as Q
from starforge.plans.reports import keyed_trips_of, trips_of
from starforge.plans.trips import DROPOFF, PICKUP
from starforge.session import ship_code, written_once

HOTSPOTS = 8
# Spark's k-means ends once no centre moves further than this, in degrees.
START_TOLERANCE = 1e-2
# Squares of points that are moved together at first, in degrees.
SQUARE = 0.001
# How many pickup points near the borders of hotspots are followed from step to step.
OPEN_SHARE = 1 / 4
MOST_OPEN = 200_000
# Dense pickup areas: how near is near, and how many trips must start there.
NEAR_MICRODEGREES = 1_000
LEAST_STARTS = 10
START_SHARE = 1 / 2_000
HOLDOUT_MODULUS = 5
# What the tip and fare models read of a trip.
TIP_COLUMNS = (
    "trip_id", "VendorID", PICKUP, "passenger_count", "trip_distance", "RatecodeID", "payment_type",
    "fare_amount", "extra", "tip_amount", "tolls_amount",
)
FARE_COLUMNS = ("trip_id", PICKUP, DROPOFF, "trip_distance", "RatecodeID", "fare_amount")
LISTED_CODES = range(1, 7)

# Fare anomalies: residuals this many robust standard deviations from the
# rate code's typical residual are flagged.
ANOMALY_Z = 5.0
# Median absolute deviation to standard deviation for a normal distribution.
MAD_TO_SIGMA = 1.4826
# Residual spread never taken below this many dollars (a rate code whose
# fares all fit exactly would otherwise flag every cent).
MIN_SPREAD = 0.5


def _is_holdout() -> Column:
    return F.col("trip_id") % HOLDOUT_MODULUS == 0


def _indicator(col: str, value) -> Column:
    return F.coalesce((F.col(col) == value).cast("double"), F.lit(0.0))


def _num(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("double"), F.lit(0.0))


def _stored_trips(spark: SparkSession, tables_dir: str, columns: tuple[str, ...]) -> DataFrame:
    """These columns of all distinct trips, written once: fitting and scoring read them several
    times, and would remove copies and number trips each time."""
    return written_once(keyed_trips_of(spark, tables_dir).select(*columns), "model-trips")


# ---------------------------------------------------------------------------
# Pickup hotspots


def hotspot_points(trips: DataFrame) -> DataFrame:
    """Distinct pickup points inside the service box (not (0, 0)) with the
    number of trips at each: k-means weights a point by its trips, so a
    stand holding a tenth of all trips is one weighted row, not millions."""
    lon, lat = "pickup_longitude", "pickup_latitude"
    located = trips.where(
        F.col(lon).isNotNull() & F.col(lat).isNotNull() & ~is_zero_point(lon, lat) & in_service_box(lon, lat)
    )
    return located.groupBy(lon, lat).agg(F.count(F.lit(1)).cast("double").alias("weight"))


def _squared_distances(places: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (places[:, :1] - centres[:, 0]) ** 2 + (places[:, 1:2] - centres[:, 1]) ** 2


def _nearest(places: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per place its nearest centre, ties to the first, and how much further the next one is."""
    apart = _squared_distances(places, centres)
    own, rows = apart.argmin(axis=1), np.arange(len(places))
    best = np.sqrt(apart[rows, own])
    apart[rows, own] = np.inf
    return own, np.sqrt(apart.min(axis=1)) - best


def _sums(points: np.ndarray, cluster: np.ndarray, k: int) -> np.ndarray:
    """Per cluster the weighted sums of both coordinates and the weight."""
    weight = points[:, 2]
    return np.column_stack([np.bincount(cluster, values, k) for values in (points[:, 0] * weight, points[:, 1] * weight, weight)])


def _moved(points: np.ndarray, centres: np.ndarray, reach: float, others: np.ndarray | float = 0.0) -> tuple[np.ndarray, np.ndarray, bool]:
    """k-means steps over ``points`` and the sums of ``others``, which stay in their clusters,
    until nothing changes or a centre has moved by half of ``reach``."""
    now = centres
    while True:
        total = others + _sums(points, _squared_distances(points, now).argmin(axis=1), len(now))
        then = np.where(total[:, 2:] > 0, total[:, :2] / np.maximum(total[:, 2:], 1), now)
        if (then == now).all():
            return then, total[:, 2], True
        if 2 * np.hypot(*(then - centres).T).max() >= reach:
            return then, total[:, 2], False
        now = then


def _squares(points: DataFrame) -> np.ndarray:
    """The mean place and the trips of each square of SQUARE degrees: at most some 420,000
    in the service box, however many points there are."""
    x, y, w = (F.col(c) for c in ("pickup_longitude", "pickup_latitude", "weight"))
    means = [(F.sum(c * w) / F.sum(w)) for c in (x, y)]
    squares = points.groupBy(F.floor(x / SQUARE).alias("column"), F.floor(y / SQUARE).alias("row")).agg(*means, F.sum(w))
    return np.array(squares.drop("column", "row").collect(), float).reshape(-1, 3)


def _steps(points: DataFrame, centres: np.ndarray, share: float) -> tuple[np.ndarray, np.ndarray, bool]:
    """``centres`` some k-means steps later, the trips of each, and whether no point changes
    its cluster any more.

    As long as no centre has moved by half of what a point is nearer to its own centre than to
    the next one, the point stays in its cluster.  So most points are read once and summed up,
    and only the ``share`` of them nearest to a border are assigned anew in each step.
    """
    ship_code(sys.modules[__name__])
    k = len(centres)

    def margins(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame({"margin": _nearest(part.to_numpy()[:, :2], centres)[1]})

    reach = points.mapInPandas(margins, "margin double").agg(F.percentile_approx("margin", share, 10_000)).first()[0]

    def summed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums, columns = np.zeros((k, 3)), ["x", "y", "weight"]
        for part in parts:
            rows = part.to_numpy()
            own, margin = _nearest(rows[:, :2], centres)
            far = margin >= reach
            sums += _sums(rows[far], own[far], k)
            yield pd.DataFrame(rows[~far], columns=columns).assign(cluster=-1)
        yield pd.DataFrame(sums, columns=columns).assign(cluster=range(k))

    found = np.array(points.mapInPandas(summed, "x double, y double, weight double, cluster long").collect(), float).reshape(-1, 4)
    is_sum = found[:, 3] >= 0
    settled, near = np.zeros((k, 3)), found[~is_sum, :3]
    np.add.at(settled, found[is_sum, 3].astype(int), found[is_sum, :3])
    return _moved(near, centres, reach, settled)


def hotspot_clusters(points: DataFrame, k: int = HOTSPOTS, seed: int = 7, max_iter: int = 100) -> DataFrame:
    """Weighted k-means on (longitude, latitude): cluster_id, center_lon,
    center_lat, trips, with each centre the mean of the points nearest to it.

    Spark's k-means gives the start, at most ``max_iter`` steps on.  Further steps follow, first
    over the trips of whole squares, then over all points until none changes its cluster.
    """
    features = VectorAssembler(inputCols=["pickup_longitude", "pickup_latitude"], outputCol="features")
    data = features.transform(points).persist()
    try:
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=START_TOLERANCE, weightCol="weight").fit(data)
        centres, settled = _moved(_squares(data), np.array(model.clusterCenters()), np.inf)[0], False
        share = min(OPEN_SHARE, MOST_OPEN / data.count())
        while not settled:
            centres, trips, settled = _steps(data.select("pickup_longitude", "pickup_latitude", "weight"), centres, share)
    finally:
        data.unpersist()
    rows = [(i, *centre, int(n)) for i, (centre, n) in enumerate(zip(centres.tolist(), trips))]
    return points.sparkSession.createDataFrame(rows, "cluster_id bigint, center_lon double, center_lat double, trips bigint")


def pickup_hotspot_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hotspot_clusters(hotspot_points(trips_of(spark, tables_dir)))


def pickup_areas(points: DataFrame) -> DataFrame:
    """Taxi stands and busy districts: area_id, trips, points and the bounds in degrees.

    ``points`` as from ``hotspot_points``.  An area's points have at least LEAST_STARTS
    trips, and at least START_SHARE of all, within NEAR_MICRODEGREES.
    """
    micro = [F.round(F.col(f"pickup_{c}") * 1_000_000).cast("bigint").alias(n) for c, n in (("longitude", "x"), ("latitude", "y"))]
    places = points.groupBy(*micro).agg(F.sum("weight").cast("bigint").alias("weight"))
    areas = dense_areas(places, NEAR_MICRODEGREES, LEAST_STARTS, START_SHARE)
    bounds = [(F.col(f"{end}_{c}") / 1_000_000).alias(f"{end}_{n}") for c, n in (("x", "lon"), ("y", "lat")) for end in ("min", "max")]
    return areas.select("area_id", F.col("weight").alias("trips"), "points", *bounds)


def pickup_density_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Areas of any shape where trips start densely."""
    return pickup_areas(hotspot_points(trips_of(spark, tables_dir)))


# ---------------------------------------------------------------------------
# Tip probability


def tip_features(trips: DataFrame) -> DataFrame:
    """Eligible trips (positive fare, recorded tip) with a label and a
    feature vector; tip_amount and total_amount are never features."""
    eligible = trips.where((F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    cols = [
        *[_indicator("payment_type", c).alias(f"pay_{c}") for c in LISTED_CODES],
        *[_indicator("RatecodeID", c).alias(f"rate_{c}") for c in LISTED_CODES],
        _indicator("VendorID", 2).alias("vendor_2"),
        _num("fare_amount").alias("fare"),
        _num("trip_distance").alias("distance"),
        _num("extra").alias("extra"),
        _num("tolls_amount").alias("tolls"),
        _num("passenger_count").alias("passengers"),
        _num(hour_of_day(PICKUP)).alias("hour"),
    ]
    named = eligible.select("trip_id", (F.col("tip_amount") > 0).cast("double").alias("label"), *cols)
    inputs = [c for c in named.columns if c not in ("trip_id", "label")]
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(named)


def tip_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tip probability of every held-out eligible trip."""
    data = tip_features(_stored_trips(spark, tables_dir, TIP_COLUMNS))
    model = LogisticRegression(maxIter=100, regParam=0.0).fit(data.where(~_is_holdout()))
    scored = model.transform(data.where(_is_holdout()))
    return scored.select("trip_id", vector_to_array("probability")[1].alias("tip_probability"))


# ---------------------------------------------------------------------------
# Fare estimate


def fare_features(trips: DataFrame) -> DataFrame:
    """Trips with a positive fare, a distance in (0, 500) and drop-off after
    pickup, with the fare as label and distance, minutes and rate code (each
    rate code with its own base, per-mile and per-minute terms) as features."""
    secs = Q.trip_seconds()
    eligible = trips.where(
        (F.col("fare_amount") > 0)
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") < 500)
        & F.col(PICKUP).isNotNull()
        & F.col(DROPOFF).isNotNull()
        & (F.col(DROPOFF) > F.col(PICKUP))
    )
    minutes = secs / F.lit(60.0)
    cols = [F.col("trip_distance").alias("distance"), minutes.alias("minutes")]
    for c in LISTED_CODES:
        r = _indicator("RatecodeID", c)
        cols += [r.alias(f"rate_{c}"), (r * F.col("trip_distance")).alias(f"rate_{c}_miles"), (r * minutes).alias(f"rate_{c}_minutes")]
    cols += [_num(hour_of_day(PICKUP)).alias("hour"), _num(weekday_monday0(PICKUP)).alias("weekday")]
    named = eligible.select("trip_id", "RatecodeID", "trip_distance", secs.alias("duration_seconds"), F.col("fare_amount").alias("label"), *cols)
    inputs = [c for c in named.columns if c not in ("trip_id", "RatecodeID", "trip_distance", "duration_seconds", "label")]
    return VectorAssembler(inputCols=inputs, outputCol="features").transform(named)


def fare_model(training: DataFrame):
    return LinearRegression(maxIter=100, regParam=0.0).fit(training)


def fare_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted fare of every held-out eligible trip."""
    data = fare_features(_stored_trips(spark, tables_dir, FARE_COLUMNS))
    model = fare_model(data.where(~_is_holdout()))
    return model.transform(data.where(_is_holdout())).select("trip_id", F.col("prediction").alias("predicted_fare"))


# ---------------------------------------------------------------------------
# Fare anomalies


def fare_anomalies(data: DataFrame, z: float = ANOMALY_Z) -> DataFrame:
    """Trips whose fare departs from the fare model's estimate by more than
    ``z`` robust standard deviations of their rate code's residuals.

    The model is fitted on all eligible trips; per rate code, the median
    residual and the median absolute deviation come from approximate
    quantile summaries, so one pass per statistic, no sort of all trips.
    """
    model = fare_model(data)
    scored = model.transform(data).withColumn("residual", F.col("label") - F.col("prediction"))
    by_code = scored.groupBy("RatecodeID").agg(F.percentile_approx("residual", 0.5, 10_000).alias("_median"))
    centred = scored.join(F.broadcast(by_code), scored["RatecodeID"].eqNullSafe(by_code["RatecodeID"])).drop(by_code["RatecodeID"])
    spread = centred.groupBy("RatecodeID").agg(
        F.percentile_approx(F.abs(F.col("residual") - F.col("_median")), 0.5, 10_000).alias("_mad")
    )
    judged = centred.join(F.broadcast(spread), centred["RatecodeID"].eqNullSafe(spread["RatecodeID"])).drop(spread["RatecodeID"])
    sigma = F.greatest(F.col("_mad") * F.lit(MAD_TO_SIGMA), F.lit(MIN_SPREAD))
    score = (F.col("residual") - F.col("_median")) / sigma
    return judged.select(
        "trip_id",
        "RatecodeID",
        "trip_distance",
        "duration_seconds",
        F.col("label").alias("fare_amount"),
        F.col("prediction").alias("expected_fare"),
        score.alias("anomaly_score"),
        F.when(score > 0, "overcharge").otherwise("undercharge").alias("direction"),
    ).where(F.abs(F.col("anomaly_score")) > z)


def fare_anomaly_detection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose fare is far from what distance, duration and rate code
    predict, scored and labelled over- or undercharge, for review."""
    return fare_anomalies(fare_features(_stored_trips(spark, tables_dir, FARE_COLUMNS)))
