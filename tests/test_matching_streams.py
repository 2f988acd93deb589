"""Streams of small made-up rows: matches of rows and notices in any order of arrival,
and silences of vendors in any batch sizes, against plain-Python versions."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from starforge.plans.trips import PICKUP
from starforge.streaming import dedup, matches, silences
from tests.test_streaming import ROW_SCHEMA, made_up_rows

NOTICES = "notice_id bigint, file_name string, landed_at timestamp_ntz"


def _land(frame, folder: str, name: str) -> None:
    os.makedirs(folder, exist_ok=True)
    frame.coalesce(1).write.parquet(f"{folder}_{name}")
    part = next(f for f in os.listdir(f"{folder}_{name}") if f.endswith(".parquet"))
    os.replace(f"{folder}_{name}/{part}", f"{folder}/{name}.parquet")


@pytest.mark.parametrize("rows_first", [True, False])
def test_rows_and_notices_meet_once_whichever_comes_first(spark, tmp_path, rows_first):
    rows = [(k, f"f{k % 7}.csv") for k in range(60)] + [(3, "f3.csv"), (90, None)]
    # f1 has two notices, f5 none; notice 2 comes three times, and one file has no rows.
    files = {0: "f0.csv", 1: "f1.csv", 2: "f2.csv", 3: "f3.csv", 4: "f4.csv", 6: "f6.csv", 7: "f1.csv", 8: "_SUCCESS"}
    notices = [(n, files[n], dt.datetime(2024, 1, 1 + n, 6)) for n in (2, 0, 7, 1, 2, 8, 3, 4, 6, 2)]
    waves = [(rows[:40], notices[6:]), (rows[40:], []), ([], notices[:6])]
    if not rows_first:
        waves.reverse()
    folders = {"rows": str(tmp_path / "rows"), "notices": str(tmp_path / "notices")}
    for n, wave in enumerate(waves):
        streams = []
        for (side, folder), received, schema in zip(folders.items(), wave, ("record_id bigint, source_file string", NOTICES)):
            empty = spark.createDataFrame([], schema)
            os.makedirs(folder, exist_ok=True)
            for k, half in enumerate((received[::2], received[1::2])):
                if half:
                    _land(spark.createDataFrame(half, schema), folder, f"{n}-{k}")
            streams.append(dedup.row_stream(spark, folder, empty.schema))
        matches.run_matches(spark, *streams, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    got = sorted(tuple(r) for r in matches.matches_of(spark, str(tmp_path / "out")).collect())
    distinct = set(notices)
    assert got == sorted((r, n, f, at) for r, f in rows for n, name, at in distinct if f == name)


def _silences(heard: set[tuple], least: int) -> set[tuple]:
    """Walk through the active hours, vendor by vendor."""
    active, found = sorted({hour for _, hour in heard}), set()
    for vendor in {v for v, _ in heard if v is not None}:
        run, started = [], False
        for hour in [*active, None]:
            if hour is None or (vendor, hour) in heard:
                if started and len(run) >= least:
                    found.add((vendor, run[0], len(run), hour))
                run, started = [], True
            else:
                run.append(hour)
    return found


@pytest.mark.parametrize("parts", [1, 4])
def test_silences_whatever_the_batch_sizes(spark, tmp_path, parts):
    rnd = random.Random(5)
    rows = []
    for n, row in enumerate(made_up_rows(n=240)):
        hour = n * 2 // 3 if n % 10 else rnd.randrange(160)  # every tenth row comes late or early
        vendor = None if n % 9 == 0 else 6 if n % 40 == 1 else 1 if 60 < hour < 100 else rnd.choice((1, 2))
        pickup = None if n % 31 == 0 else str(dt.datetime(2024, 3, 1) + dt.timedelta(hours=hour, minutes=n % 60))
        rows.append((*row[:3], vendor, pickup, *row[5:]))
    for k in range(parts):
        _land(spark.createDataFrame(rows[k * 240 // parts : (k + 1) * 240 // parts], ROW_SCHEMA), str(tmp_path / "rows"), str(k))
        if k in (0, parts - 1):  # the second run takes up where the first ended
            stream = dedup.row_stream(spark, str(tmp_path / "rows"), spark.createDataFrame([], ROW_SCHEMA).schema)
            silences.run_hours_heard(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint"))
    column = ROW_SCHEMA.split(", ").index(f"{PICKUP} string")
    heard = {(r[3], dt.datetime.fromisoformat(r[column]).replace(minute=0)) for r in rows if r[column]}
    for least in (1, 6):
        got = [tuple(r) for r in silences.silences_of(spark, str(tmp_path / "out"), least).collect()]
        assert len(got) == len(set(got)) and set(got) == _silences(heard, least)
    assert {v for v, *_ in got} == {1, 2, 6} and any(r[3] is None for r in got)
