"""Forecasts of pickups per area: their rows, what they may know, and their error."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from starforge.plans import forecast
from starforge.plans.corrections import corrected_trips
from starforge.plans.trips import PICKUP

KEY = ["cell_lon", "cell_lat", "pickup_date"]
WEEK = dt.timedelta(7)


def _scaled_error(rows: pd.DataFrame, guess: str) -> float:
    """Absolute error once each day's guesses sum to the day's rides."""
    totals = rows.groupby("pickup_date")[["rides", guess]].transform("sum")
    return (rows.rides - rows[guess] * (totals.rides / totals[guess]).where(totals[guess] > 0, 0)).abs().sum()


@pytest.mark.parametrize("size", ["sf0001", "sf001", "odd"])
def test_forecasts_beat_the_week_before(spark, request, size):
    rides = corrected_trips(spark, request.getfixturevalue(size))
    got = forecast.forecast_last_week(rides).toPandas()
    daily = forecast.daily_pickups(rides).toPandas()
    first = daily.pickup_date.max() - dt.timedelta(6)
    cells = daily[daily.pickup_date < first][KEY[:2]].drop_duplicates()
    assert len(got) == 7 * len(cells) == len(got[KEY].drop_duplicates())
    assert set(map(tuple, got[KEY[:2]].to_numpy())) == set(map(tuple, cells.to_numpy()))
    assert set(got.pickup_date) == {first + dt.timedelta(n) for n in range(7)}
    assert got.forecast_pickups.between(0, 1e12).all()
    before = daily.assign(pickup_date=daily.pickup_date + WEEK).rename(columns={"rides": "week_before"})
    rows = got.merge(daily, how="left", on=KEY).merge(before, how="left", on=KEY).fillna({"rides": 0, "week_before": 0})
    assert _scaled_error(rows, "forecast_pickups") <= 0.9 * _scaled_error(rows, "week_before")


def _rides(spark, counts: dict[tuple[float, dt.date], int]):
    """Made-up rides: how many start at a longitude on a date."""
    rows = [(lon, 40.755, dt.datetime.combine(day, dt.time(9)), n) for (lon, day), n in counts.items()]
    frame = spark.createDataFrame(rows, f"pickup_longitude double, pickup_latitude double, {PICKUP} timestamp_ntz, n int")
    return frame.withColumn("n", F.explode(F.sequence(F.lit(1), "n"))).drop("n")


def test_weekdays_are_learnt_and_the_held_out_week_is_not_seen(spark):
    office, park, start = -73.985, -73.965, dt.date(2024, 1, 1)  # a Monday
    counts = {}
    for n in range(140):
        day, weekend = start + dt.timedelta(n), n % 7 > 4
        counts |= {(office, day): 10 if weekend else 90, (park, day): 60 if weekend else 10}
    results = []
    for changed in (False, True):
        if changed:
            counts |= {(park, start + dt.timedelta(n)): 500 for n in range(133, 139)}
        got = forecast.forecast_last_week(_rides(spark, counts)).toPandas().sort_values(KEY).reset_index(drop=True)
        results.append(got)
    pd.testing.assert_frame_equal(*results)
    weekend = got.pickup_date.map(lambda d: d.weekday() > 4)
    expected = {(-7399, False): 90, (-7399, True): 10, (-7397, False): 10, (-7397, True): 60}
    for (lon, free), rides in expected.items():
        days = got[(got.cell_lon == lon) & (weekend == free)]
        assert len(days) == (2 if free else 5)
        assert (days.forecast_pickups - rides).abs().max() < 0.25 * max(rides, 30)


def test_without_earlier_rides_there_is_no_forecast(spark):
    assert forecast.forecast_last_week(_rides(spark, {(-73.985, dt.date(2024, 1, 1)): 3})).count() == 0
    assert forecast.forecast_last_week(_rides(spark, {(0.5, dt.date(2024, 1, 1)): 1}).limit(0)).count() == 0
