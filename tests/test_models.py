"""Learned models: checked against the laws and quality bounds they promise,
computed independently in plain Python on the collected results."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starforge.plans import models, reports


def _auc(labels: np.ndarray, scores: np.ndarray) -> float:
    order = pd.Series(scores).rank(method="average").to_numpy()
    pos = labels == 1
    n_pos, n_neg = pos.sum(), (~pos).sum()
    return (order[pos].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


@pytest.mark.parametrize("steps", [1, 100])
def test_hotspot_clusters_obey_kmeans_laws(spark, sf001, steps):
    points = models.hotspot_points(reports.trips_of(spark, sf001))
    got = models.hotspot_clusters(points, max_iter=steps).toPandas().sort_values("cluster_id")
    pts = models.hotspot_points(reports.trips_of(spark, sf001)).toPandas()
    assert list(got.cluster_id) == list(range(8))
    assert (got.trips > 0).all()
    assert got.trips.sum() == pts.weight.sum()
    centres = got[["center_lon", "center_lat"]].to_numpy()
    xy = pts[["pickup_longitude", "pickup_latitude"]].to_numpy()
    d = ((xy[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearest = d.argmin(axis=1)
    counts = np.bincount(nearest, weights=pts.weight.to_numpy(), minlength=8)
    assert list(counts.astype(int)) == list(got.trips)
    for c in range(8):
        m = nearest == c
        w = pts.weight.to_numpy()[m]
        mean = (xy[m] * w[:, None]).sum(axis=0) / w.sum()
        assert np.allclose(mean, centres[c], rtol=1e-6, atol=0)


def test_tip_probability_auc(spark, sf001):
    got = models.tip_prediction(spark, sf001).toPandas()
    keyed = reports.keyed_trips_of(spark, sf001)
    eligible = keyed.where((F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull())
    held = eligible.where(F.col("trip_id") % 5 == 0).select("trip_id", (F.col("tip_amount") > 0).cast("int").alias("y")).toPandas()
    assert sorted(got.trip_id) == sorted(held.trip_id)
    assert got.tip_probability.between(0, 1).all()
    m = held.merge(got, on="trip_id")
    assert _auc(m.y.to_numpy(), m.tip_probability.to_numpy()) >= 0.85


def test_fare_estimate_median_relative_error(spark, sf001):
    got = models.fare_estimate_model(spark, sf001).toPandas()
    keyed = reports.keyed_trips_of(spark, sf001).toPandas()
    k = keyed.set_index("trip_id")
    secs = (k.tpep_dropoff_datetime - k.tpep_pickup_datetime).dt.total_seconds()
    ok = (k.fare_amount > 0) & (k.trip_distance > 0) & (k.trip_distance < 500) & (secs > 0)
    held = k[ok & (k.index % 5 == 0)]
    assert sorted(got.trip_id) == sorted(held.index)
    m = got.set_index("trip_id").join(held.fare_amount)
    rel = (m.predicted_fare - m.fare_amount).abs() / m.fare_amount
    assert rel.median() <= 0.15


def test_injected_fare_anomaly_is_flagged(spark, sf001):
    keyed = reports.keyed_trips_of(spark, sf001)
    # Made-up meter fault: one ordinary trip's fare multiplied by twenty.
    target = keyed.where((F.col("RatecodeID") == 1) & (F.col("trip_distance") > 1) & (F.col("fare_amount") > 5)).orderBy("trip_id").first().trip_id
    broken = keyed.withColumn(
        "fare_amount", F.when(F.col("trip_id") == target, F.col("fare_amount") * 20).otherwise(F.col("fare_amount"))
    )
    flagged = models.fare_anomalies(models.fare_features(broken)).toPandas()
    row = flagged[flagged.trip_id == target]
    assert len(row) == 1 and row.direction.iloc[0] == "overcharge"
    assert (flagged.anomaly_score.abs() > models.ANOMALY_Z).all()
    assert len(flagged) < 0.01 * keyed.count()


def test_hotspots_settle_within_few_jobs(spark):
    # Evenly scattered points keep changing their hotspot for hundreds of k-means steps.
    points = spark.range(20_000).select(
        (F.rand(3) * 0.6 - 74.2).alias("pickup_longitude"), (F.rand(4) * 0.5 + 40.5).alias("pickup_latitude"), F.lit(1.0).alias("weight")
    )
    spark.sparkContext.setJobGroup("hotspots", "hotspots of scattered points")
    try:
        models.hotspot_clusters(points)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("hotspots")) < 80


def _shuffles(df) -> bool:
    return "Exchange" in df._jdf.queryExecution().executedPlan().toString().replace("BroadcastExchange", "")


def test_fare_models_prepare_the_trips_once(spark, sf0001):
    assert not _shuffles(models.fare_estimate_model(spark, sf0001))
    data = models.fare_features(models._stored_trips(spark, sf0001, models.FARE_COLUMNS))
    assert not _shuffles(data)


def test_the_tip_model_prepares_the_trips_once(spark, sf0001):
    assert not _shuffles(models.tip_prediction(spark, sf0001))
