"""Helpers to compare a Spark DataFrame with rows from DuckDB."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

REPORT_TABLES = ("chicago_reports", "la_reports", "austin_reports", "sf_reports",
                 "export_lines", "portal_manifest", "catalog_pages", "area_census")


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with each typed table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in REPORT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        v = v.item()
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "isoformat") and not hasattr(v, "hour"):
        import datetime
        return datetime.datetime(v.year, v.month, v.day)
    return v


def rows_of(pdf: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in pdf[list(columns)].itertuples(index=False):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(t):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in t)


def assert_same_rows(spark_df, expected: pd.DataFrame, float_tol: float = 1e-6) -> None:
    cols = spark_df.columns
    got = sorted(rows_of(spark_df.toPandas(), cols), key=_key)
    exp = sorted(rows_of(expected, cols), key=_key)
    assert len(got) == len(exp), f"row count {len(got)} != expected {len(exp)}"
    for g, e in zip(got, exp):
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, (float, int)):
                assert math.isclose(a, b, rel_tol=float_tol, abs_tol=float_tol), (g, e)
            else:
                assert a == b, f"{g} != {e}"
