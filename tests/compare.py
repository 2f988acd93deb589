"""Compare a Spark result with an expected result computed another way."""

from __future__ import annotations

import datetime as _dt
import math
from collections.abc import Sequence

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if s.dtype == object and any(isinstance(v, _dt.date) for v in s if v is not None):
            s = pd.to_datetime(s)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype("object").where(s.notna(), None)
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype("object")
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64")
        else:
            s = s.astype("object").where(s.notna(), None)
        out[c] = s
    return out


def _sort_key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    return (1, repr(v) if not isinstance(v, (int, float, np.floating, np.integer)) else f"{float(v):+030.10f}")


def assert_same_rows(
    actual: pd.DataFrame,
    expected: pd.DataFrame,
    key: Sequence[str] | None = None,
    rel: float = 1e-9,
    abs_tol: float = 1e-9,
) -> None:
    """Equal as multisets of rows (or as keyed rows when ``key`` is given),
    with the same column names in the same order; doubles within tolerance,
    nulls equal nulls."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    cols = list(key) if key else list(a.columns)
    a = a.iloc[sorted(range(len(a)), key=lambda i: tuple(_sort_key(a[c].iat[i]) for c in cols))].reset_index(drop=True)
    e = e.iloc[sorted(range(len(e)), key=lambda i: tuple(_sort_key(e[c].iat[i]) for c in cols))].reset_index(drop=True)
    for c in a.columns:
        av, ev = a[c].to_numpy(), e[c].to_numpy()
        for i, (x, y) in enumerate(zip(av, ev)):
            xn = x is None or (isinstance(x, float) and math.isnan(x))
            yn = y is None or (isinstance(y, float) and math.isnan(y))
            if xn or yn:
                assert xn and yn, f"column {c} row {i}: {x!r} != {y!r}"
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"column {c} row {i}: {x!r} != {y!r}"
            else:
                assert x == y, f"column {c} row {i}: {x!r} != {y!r}"
