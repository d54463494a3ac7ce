"""Helpers to compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (0, "")
        return (1, f"{v:.9e}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return (1, v.isoformat())
    if hasattr(v, "isoformat"):
        return (1, pd.Timestamp(v).isoformat())
    if isinstance(v, (list, tuple)):
        return (1, repr([_norm(x) for x in v]))
    if hasattr(v, "tolist"):
        plain = v.tolist()
        return (1, repr([_norm(x) for x in plain])) if isinstance(plain, list) else _norm(plain)
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, int):
        return (1, str(v))
    return (1, str(v))


def rows_of(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out)


def assert_same_rows(spark_df, tables_dir: str, sql: str, ordered_by: str | None = None) -> None:
    """Same columns and the same multiset of rows (floats to ten digits)."""
    got = spark_df.toPandas()
    want = duckdb_frame(tables_dir, sql)
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    for c in got.columns:
        if got[c].dtype == "float64":  # also whole numbers with NULLs
            want[c] = want[c].astype("float64")
    g, w = rows_of(got), rows_of(want)
    if g != w:
        diff = [(a, b) for a, b in zip(g, w) if a != b][:5]
        raise AssertionError(f"rows differ, first pairs: {diff}")
    if ordered_by:
        vals = list(got[ordered_by])
        assert vals == sorted(vals)
