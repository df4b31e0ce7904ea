"""Comparison helpers for the tests."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from cohortlens.schema import ENROLMENTS_SCHEMA


def _plain(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "tolist") and not isinstance(v, str):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    return v


def normalise(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if str(df[c].dtype).startswith("datetime"):
            s = df[c]
            if getattr(s.dt, "tz", None) is not None:
                s = s.dt.tz_convert("UTC").dt.tz_localize(None)
            df[c] = s.astype("datetime64[us]")
        elif df[c].dtype == object:
            df[c] = df[c].map(_plain)
    return df


def assert_frames_match(got: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-9, ordered: bool = False) -> None:
    """Same columns, same rows (as a multiset unless ``ordered``), floats within ``rel``."""
    got, expected = normalise(got), normalise(expected)
    assert list(got.columns) == list(expected.columns)
    assert len(got) == len(expected), f"{len(got)} rows vs {len(expected)}"
    cols = list(got.columns)
    if not ordered:
        key = lambda s: s.map(lambda v: (v is None or (isinstance(v, float) and math.isnan(v)), str(v)))
        got = got.sort_values(cols, key=key).reset_index(drop=True)
        expected = expected.sort_values(cols, key=key).reset_index(drop=True)
    for c in cols:
        a, b = got[c], expected[c]
        if a.dtype.kind == "f" or b.dtype.kind == "f":
            a = pd.to_numeric(a, errors="coerce").astype(float)
            b = pd.to_numeric(b, errors="coerce").astype(float)
            both_null = a.isna() & b.isna()
            close = (a - b).abs() <= rel * (1 + b.abs())
            bad = ~(both_null | close)
            assert not bad.any(), f"column {c}: {a[bad].head().tolist()} vs {b[bad].head().tolist()}"
        elif any(isinstance(x, tuple) for x in a):
            for x, y in zip(a, b):
                assert (x is None) == (y is None), f"column {c}: {x} vs {y}"
                if x is not None:
                    assert len(x) == len(y) and all(
                        p == q or abs(float(p) - float(q)) <= rel * (1 + abs(float(q))) for p, q in zip(x, y)
                    ), f"column {c}: {x} vs {y}"
        else:
            sa = [str(_plain(x)) if _plain(x) is not None else None for x in a]
            sb = [str(_plain(x)) if _plain(x) is not None else None for x in b]
            assert sa == sb, f"column {c} differs"


def duckdb_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per student table of a data folder."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["enrolments", "current_students", "enrolment_lines"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def duckdb_over_frames(**frames: pd.DataFrame) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name, pdf in frames.items():
        con.register(name, pdf)
    return con


def enrolment_rows(spark, rows: list[dict]):
    """An enrolments DataFrame from a few rows given as dicts (other columns null)."""
    names = ENROLMENTS_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], ENROLMENTS_SCHEMA)
