"""Comparison helpers: run reference SQL in DuckDB and compare with a Spark result."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("tumor_records", "followup_updates", "extract_batches", "registries")


def duck(source_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if hasattr(v, "item") and not isinstance(v, (list, tuple)):
        v = v.item()
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_localize(None) if v.tzinfo else v
        return v.to_datetime64()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return pd.Timestamp(v).tz_convert("UTC").tz_localize(None).to_datetime64()
    if hasattr(v, "year"):
        return pd.Timestamp(v).to_datetime64()
    return v


def _rows(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.astype(object).itertuples(index=False):
        out.append(tuple(None if (not isinstance(v, (list, tuple)) and pd.isna(v)) else _norm(v)
                         for v in rec))
    return out


def _key(row, digits):
    return tuple((x is None, str(round(x, digits)) if isinstance(x, float) else str(x)) for x in row)


def _close(x, y, rel):
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-9)
    return x == y


def assert_same(spark_df, expected: pd.DataFrame, digits: int = 4, rel: float = 1e-6):
    """Same columns, same row count, and the same rows in any order (doubles within ``rel``)."""
    got = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    a = sorted(_rows(got), key=lambda r: _key(r, digits))
    b = sorted(_rows(expected), key=lambda r: _key(r, digits))
    for x, y in zip(a, b):
        assert len(x) == len(y) and all(_close(u, v, rel) for u, v in zip(x, y)), (x, y)
