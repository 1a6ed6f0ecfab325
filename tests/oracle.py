"""Compare a Spark result with the same question asked of DuckDB over the same files."""

from __future__ import annotations

import datetime
import json
import math
import os

import duckdb
import pandas as pd


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (which must be set)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _norm(v, json_cols: bool = False):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        r = round(v, 6)
        # nullable integer columns arrive as floats on one side only
        return int(r) if r.is_integer() else r
    if hasattr(v, "item") and not isinstance(v, (bytes, bytearray)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if json_cols and isinstance(v, str):
        return json.dumps(json.loads(v), sort_keys=True)
    if type(v).__name__ == "Decimal":
        return _norm(float(v))
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if isinstance(v, datetime.date):
        return pd.Timestamp(v)
    return v


def rows_of(df: pd.DataFrame, cols: list[str], json_cols=()) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v, c in json_cols) for v, c in zip(rec, cols)))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, expected: pd.DataFrame, json_cols=()) -> None:
    """Same multiset of rows (order ignored), floats to six places."""
    cols = list(spark_df.columns)
    assert [c.lower() for c in expected.columns] == [c.lower() for c in cols], (cols, list(expected.columns))
    expected.columns = cols
    got = sorted(rows_of(spark_df.toPandas(), cols, json_cols), key=_key)
    want = sorted(rows_of(expected, cols, json_cols), key=_key)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
