"""Streaming jobs on small made-up landings: first copies whatever the batch
sizes, restarts without loss or repeats, exactly-once ingestion with
archiving, and per-file refreshes that survive a failed file."""

from __future__ import annotations

import os
import random
import tempfile
import time

import pandas as pd
import pytest
from pyspark.sql import functions as F
from starforge.plans.trips import DATA_COLUMNS
from starforge.streaming import dedup, lateness
from tests.compare import assert_same_rows

DAY = 24 * 3600

ROW_SCHEMA = (
    "record_id bigint, source_file string, line_number bigint, VendorID bigint, tpep_pickup_datetime string, "
    "tpep_dropoff_datetime string, passenger_count bigint, trip_distance double, pickup_longitude double, "
    "pickup_latitude double, RatecodeID bigint, store_and_fwd_flag string, dropoff_longitude double, "
    "dropoff_latitude double, payment_type bigint, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, improvement_surcharge double, total_amount double, "
    "congestion_surcharge double"
)


def made_up_rows(n: int = 300, seed: int = 3) -> list[tuple]:
    """Made-up received rows: a pool of trips, some re-sent many times, near
    copies that differ in one value, and nulls in key columns."""
    rnd = random.Random(seed)
    pool = []
    for i in range(60):
        pick = f"2024-01-{1 + i % 28:02d} {i % 24:02d}:{i % 60:02d}:00"
        drop = None if i % 13 == 0 else f"2024-01-{1 + i % 28:02d} {i % 24:02d}:{(i + 7) % 60:02d}:00"
        flag = [None, "N", "Y", " N", "n"][i % 5]
        vendor = None if i % 17 == 0 else 1 + i % 2
        pool.append((vendor, pick, drop, i % 4, 1.5 + i, -73.9, 40.7, 1 + i % 6, flag, -73.95, 40.75, i % 7, 10.0 + i, 0.5, 0.5, 1.0, 0.0, 0.3, 12.3 + i, None))
    rows = []
    for rid in range(n):
        trip = pool[0] if rid % 9 == 0 else rnd.choice(pool)
        rows.append((rid * 3 + 11, f"f{rid // 50}.csv", rid % 50 + 2, *trip))
    return rows


def _expected_first(rows: list[tuple]) -> set[int]:
    df = pd.DataFrame(rows, columns=["record_id", "source_file", "line_number", *DATA_COLUMNS])
    key = df[list(DATA_COLUMNS)].astype(str).agg("|".join, axis=1)
    return set(df.assign(k=key).groupby("k").record_id.min())


def _land_parquet(spark, rows, folder, parts):
    chunks = [rows[j * len(rows) // parts : (j + 1) * len(rows) // parts] for j in range(parts)]
    scratch = tempfile.mkdtemp(prefix="starforge-parts-")
    for j, chunk in enumerate(chunks):
        target = f"{scratch}/part-{j:04d}"
        spark.createDataFrame(chunk, ROW_SCHEMA).coalesce(1).write.parquet(target)
        for f in os.listdir(target):
            if f.endswith(".parquet"):
                os.replace(os.path.join(target, f), os.path.join(folder, f"part-{j:04d}.parquet"))
                os.utime(os.path.join(folder, f"part-{j:04d}.parquet"), (1_000_000 + j, 1_000_000 + j))


@pytest.mark.parametrize("parts", [1, 3, 12])
def test_first_copies_whatever_the_batch_sizes(spark, parts):
    rows = made_up_rows()
    run = tempfile.mkdtemp(prefix="starforge-stream-")
    landing = f"{run}/landing"
    os.makedirs(landing)
    _land_parquet(spark, rows, landing, parts)
    schema = spark.createDataFrame([], ROW_SCHEMA).schema
    dedup.run_first_copies(spark, dedup.row_stream(spark, landing, schema), f"{run}/out", f"{run}/ck", f"{run}/totals")
    got = dedup.first_copies_of(spark, f"{run}/out").toPandas()
    assert set(got.record_id) == _expected_first(rows)
    assert len(got) == len(set(got.record_id))
    firsts = pd.DataFrame(rows, columns=["record_id", "source_file", "line_number", *DATA_COLUMNS])
    firsts = firsts[firsts.record_id.isin(got.record_id)]
    want = firsts.groupby("VendorID", dropna=False).agg(trips=("record_id", "size"), total_sum=("total_amount", "sum")).reset_index()
    totals = dedup.vendor_totals_of(spark, f"{run}/totals").toPandas()
    assert_same_rows(totals, want[["VendorID", "trips", "total_sum"]], key=["VendorID"])


def test_restart_neither_reemits_nor_loses(spark):
    rows = made_up_rows(seed=5)
    run = tempfile.mkdtemp(prefix="starforge-restart-")
    staging, landing = f"{run}/staging", f"{run}/landing"
    os.makedirs(staging)
    os.makedirs(landing)
    _land_parquet(spark, rows, staging, 4)
    schema = spark.createDataFrame([], ROW_SCHEMA).schema
    names = sorted(f for f in os.listdir(staging) if f.endswith(".parquet"))
    for wave in (names[:2], names[2:]):
        for n in wave:
            os.replace(os.path.join(staging, n), os.path.join(landing, n))
        dedup.run_first_copies(spark, dedup.row_stream(spark, landing, schema), f"{run}/out", f"{run}/ck")
    got = dedup.first_copies_of(spark, f"{run}/out").toPandas()
    assert sorted(got.record_id) == sorted(_expected_first(rows))


def test_each_streamed_row_is_worked_on_once(spark, tmp_path):
    rows = made_up_rows(seed=6)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land_parquet(spark, rows, landing, 2)
    worked_on = spark.sparkContext.accumulator(0)

    @F.udf("boolean")
    def counted(_):
        worked_on.add(1)
        return True

    stream = dedup.row_stream(spark, landing, spark.createDataFrame([], ROW_SCHEMA).schema).where(counted("record_id"))
    dedup.run_first_copies(spark, stream, str(tmp_path / "out"), str(tmp_path / "ck"), str(tmp_path / "totals"))
    assert worked_on.value == len(rows)


def test_trips_seen_before_are_not_held_in_memory(spark, tmp_path):
    rows = made_up_rows(seed=7)
    landing = str(tmp_path / "landing")
    os.makedirs(landing)
    _land_parquet(spark, rows, landing, 3)
    os.makedirs(tmp_path / "out" / "batch=1")  # as a run leaves it that stops while it writes
    stream = dedup.row_stream(spark, landing, spark.createDataFrame([], ROW_SCHEMA).schema)
    dedup.run_first_copies(spark, stream, str(tmp_path / "out"), str(tmp_path / "ck"))
    assert {r.record_id for r in dedup.first_copies_of(spark, str(tmp_path / "out")).collect()} == _expected_first(rows)
    # Spark keeps a streaming state in executor memory and saves it here.
    assert not os.path.exists(tmp_path / "ck" / "state")


def test_delays_are_stored_without_whole_trips(spark):
    delays = lateness.with_delays(spark.createDataFrame(made_up_rows(n=20), ROW_SCHEMA))
    assert set(delays.columns) == {"record_id", "tpep_pickup_datetime", "key_a", "key_b", "pickup_hour", "delay"}


def _write(folder, name, lines, mtime):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(ln + "\n" for ln in lines))
    os.utime(path, (mtime, mtime))


HEADER = ",".join(DATA_COLUMNS)


def _line(i: int, bad: bool = False) -> str:
    pick = "not recorded" if bad else f"2024-02-{1 + i % 28:02d} 10:{i % 60:02d}:00"
    return f"{1 + i % 2},{pick},2024-02-{1 + i % 28:02d} 11:00:00,1,{1.0 + i},-73.9,40.7,1,N,-73.95,40.75,1,{10 + i}.5,0.5,0.5,1.0,0.0,0.3,{12 + i}.8,"


@pytest.mark.parametrize("zone, parts", [("UTC", 1), ("America/New_York", 4)])
def test_hours_lose_no_trip_and_late_rows_are_counted(spark, zone, parts):
    rows = made_up_rows(n=200, seed=11)
    run = tempfile.mkdtemp(prefix="starforge-hourly-")
    landing = f"{run}/landing"
    os.makedirs(landing)
    _land_parquet(spark, rows, landing, parts)
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        stream = dedup.row_stream(spark, landing, spark.createDataFrame([], ROW_SCHEMA).schema)
        lateness.run_arrivals(spark, stream, f"{run}/out", f"{run}/ck")
        hours = {r.hour_start: (r.trips, r.late_trips, r.closed) for r in lateness.hourly_counts(spark, f"{run}/out", DAY).collect()}
        audit = {tuple(r) for r in lateness.late_row_audit(spark, f"{run}/out", DAY).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    newest, delays, first = None, {}, {}
    for row in rows:
        pickup = pd.Timestamp(row[4])
        hour = pickup.floor("h").to_pydatetime()
        over = newest - hour - pd.Timedelta(hours=1) if newest else pd.Timedelta(0)
        delay = max(0, int(over.total_seconds()))
        delays.setdefault(hour, []).append(delay)
        first.setdefault((hour, row[3:]), delay)
        newest = max(newest or pickup, pickup)
    per_hour = {h: [d for (hour, _), d in first.items() if hour == h] for h in delays}
    closed = {h: (newest - h).total_seconds() - 3600 >= DAY for h in delays}
    assert hours == {h: (len(d), sum(x >= DAY for x in d), closed[h]) for h, d in per_hour.items()}
    assert audit == {
        (h, len(delays[h]), sum(x >= DAY for x in delays[h]), sum(x >= DAY for x in d), max(d)) for h, d in per_hour.items() if closed[h]
    }
    assert any(lost for _, _, _, lost, _ in audit)


def _landed(folder, name: str, fare: float, age_days: int = 0) -> None:
    """A made-up upload of one trip."""
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(f"VendorID,fare_amount\n1,{fare}\n")
    if age_days:
        then = time.time() - age_days * 86400
        os.utime(path, (then, then))
