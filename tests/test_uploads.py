"""Raw CSV uploads: reading files with line numbers, parsing by header name,
quarantine and line accounting, checked against a plain-Python parser."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

import pandas as pd
import pytest

from starforge.plans import uploads
from starforge.plans.trips import CLASSIC_COLUMNS, DATA_COLUMNS, TRIP_SCHEMA
from starforge.sources import read_table
from tests.compare import assert_same_rows

NULLS = {"", "NA", "N/A", "null", "NULL", "NaN", "None"}
INTS = {f.name for f in TRIP_SCHEMA.fields if f.dataType.typeName() == "long"}
DOUBLES = {f.name for f in TRIP_SCHEMA.fields if f.dataType.typeName() == "double"}
STAMPS = {"tpep_pickup_datetime", "tpep_dropoff_datetime"}


def py_split(text: str) -> list[str]:
    fields, cur, i, quoted_start = [], [], 0, True
    while i <= len(text):
        if i == len(text):
            fields.append("".join(cur))
            break
        ch = text[i]
        if ch == '"' and quoted_start and not cur:
            j, buf = i + 1, []
            while j < len(text):
                if text[j] == '"' and j + 1 < len(text) and text[j + 1] == '"':
                    buf.append('"')
                    j += 2
                elif text[j] == '"':
                    break
                else:
                    buf.append(text[j])
                    j += 1
            cur = list(buf)
            i = j + 1
            quoted_start = False
            continue
        if ch == ",":
            fields.append("".join(cur))
            cur, quoted_start = [], True
        else:
            cur.append(ch)
            quoted_start = False
        i += 1
    return fields


def py_value(name, v):
    """(value, ok) for one field under the upload typing rules."""
    if v in NULLS:
        return None, True
    if name in INTS:
        return (int(v[:-2] if v.endswith(".0") else v), True) if re.fullmatch(r"[+-]?\d+(\.0)?", v) else (None, False)
    if name in DOUBLES:
        return (float(v), True) if re.fullmatch(r"[+-]?(\d+(\.\d*)?|\.\d+)", v) else (None, False)
    if name in STAMPS:
        m = re.fullmatch(r"(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})", v)
        if not m:
            return None, False
        try:
            return dt.datetime(*map(int, m.groups())), True
        except ValueError:
            return None, False
    return v, True


def py_parse(lines: pd.DataFrame):
    """Brute-force outcomes: list of (file, line, outcome, reason, values)."""
    out = []
    for name, g in lines.groupby("file_name"):
        g = g.sort_values("line_number")
        strip = lambda s: re.sub("\r$", "", s[1:] if s.startswith("﻿") else s)
        header = strip(g.iloc[0].line)
        names = py_split(header)
        for r in g.itertuples():
            if r.line_number == 1:
                out.append((name, r.line_number, "header", None, None))
                continue
            text = strip(r.line)
            if text == "" or text == header:
                out.append((name, r.line_number, "skipped", None, None))
                continue
            fields = py_split(text)
            if len(fields) != len(names):
                out.append((name, r.line_number, "bad", "field_count", None))
                continue
            values, ok = {}, True
            for col in DATA_COLUMNS:
                if col in names:
                    v, good = py_value(col, fields[names.index(col)])
                    ok &= good
                    values[col] = v
                else:
                    values[col] = None
            out.append((name, r.line_number, "good" if ok else "bad", None if ok else "bad_value", values))
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_parser_matches_plain_python(spark, which, request):
    folder = request.getfixturevalue("sf001" if which == "sf0.01" else "odd")
    lines = read_table(spark, folder, "csv_lines").select("file_name", "line_number", "line")
    expected = py_parse(lines.toPandas())
    parsed = uploads.parse_uploads(lines)
    got = parsed.outcomes.select("file_name", "line_number", "outcome", "reason").toPandas()
    want = pd.DataFrame([(f, n, o, r) for f, n, o, r, _ in expected], columns=["file_name", "line_number", "outcome", "reason"])
    assert_same_rows(got, want, key=["file_name", "line_number"])
    rows = uploads.upload_rows(parsed).toPandas()
    good = pd.DataFrame(
        [{"file_name": f, "line_number": n, **v} for f, n, o, _, v in expected if o == "good"],
        columns=["file_name", "line_number", *DATA_COLUMNS],
    )
    assert_same_rows(rows, good, key=["file_name", "line_number"])


def test_line_outcomes_account_for_every_line(spark, sf001):
    out = uploads.upload_line_outcomes(spark, sf001).toPandas()
    assert (out.lines == 1 + out.skipped + out.good + out.bad).all()
    total = read_table(spark, sf001, "csv_lines").count()
    assert out.lines.sum() == total


def test_schema_drift(spark, sf001):
    lines = read_table(spark, sf001, "csv_lines").where("line_number = 1").toPandas()
    got = uploads.upload_schema_drift(spark, sf001).toPandas()
    assert len(got) == len(lines)
    for r in lines.itertuples():
        g = got[got.file_name == r.file_name].iloc[0]
        text = r.line
        assert g.has_bom == text.startswith("﻿")
        assert g.crlf == text.endswith("\r")
        names = re.sub("\r$", "", text.lstrip("﻿")).split(",")
        assert g.column_count == len(names)
        assert g.missing_columns == len([c for c in CLASSIC_COLUMNS if c not in names])
        assert g.unknown_columns == len([n for n in names if n not in (*CLASSIC_COLUMNS, "congestion_surcharge")])
        std = names == list(CLASSIC_COLUMNS) or names == [*CLASSIC_COLUMNS, "congestion_surcharge"]
        assert g.standard_order == std


def _write(folder: str, name: str, lines: list[str]) -> None:
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        for ln in lines:
            fh.write(ln + "\n")


def test_columns_bind_by_name_and_tokens_become_null(spark):
    # Made-up upload: columns shuffled, null tokens, '1.0' integers, a quoted flag.
    header = "fare_amount,VendorID,store_and_fwd_flag,tpep_pickup_datetime,passenger_count,extra_col"
    lines = [
        (1, "﻿" + header + "\r"),
        (2, '12.5,1.0,"x""y,z",2024-01-02T03:04:05,NA,whatever\r'),
        (3, "NaN,2,N,2024-02-30 10:15:00,1,\r"),
        (4, "7,1.5,N,2024-01-02 03:04:05,1,\r"),
        (5, header + "\r"),
        (6, "\r"),
        (7, "1,2\r"),
    ]
    df = spark.createDataFrame([("f.csv", n, t) for n, t in lines], "file_name string, line_number bigint, line string")
    parsed = uploads.parse_uploads(df)
    rows = uploads.upload_rows(parsed).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.fare_amount, r.VendorID, r.store_and_fwd_flag, r.passenger_count) == (12.5, 1, 'x"y,z', None)
    assert r.tpep_pickup_datetime == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert r.RatecodeID is None and r.congestion_surcharge is None
    q = {x.line_number: x.reason for x in parsed.quarantine.collect()}
    assert q == {3: "bad_value", 4: "bad_value", 7: "field_count"}
    outcomes = {x.line_number: x.outcome for x in parsed.outcomes.collect()}
    assert outcomes[1] == "header" and outcomes[5] == "skipped" and outcomes[6] == "skipped"
