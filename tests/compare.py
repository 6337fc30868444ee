"""Comparison of a Spark report with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["log_lines", "log_files", "live_lines", "ip_responses", "file_machines"]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm_value(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, int) and not isinstance(v, bool):
        v = float(v)
    if type(v) is dt.date:
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9e}")
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm_value(v.tolist())
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm_value(v) for v in rec))
    return out


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def diff_rows(spark_df, folder: str, sql: str, limit: int = 5) -> str | None:
    """None when the Spark result equals the SQL result as a multiset of rows, else a report."""
    got_pdf = spark_df.toPandas()
    want_pdf = duckdb_result(folder, sql)
    if list(got_pdf.columns) != list(want_pdf.columns):
        return f"columns differ: spark {list(got_pdf.columns)} sql {list(want_pdf.columns)}"
    cols = list(got_pdf.columns)
    got = sorted(rows_of(got_pdf, cols), key=_key)
    want = sorted(rows_of(want_pdf, cols), key=_key)
    if got == want:
        return None
    from collections import Counter

    g, w = Counter(got), Counter(want)
    extra = list((g - w).elements())[:limit]
    missing = list((w - g).elements())[:limit]
    return (
        f"{len(got)} rows vs {len(want)} expected; columns {cols}\n"
        f"unexpected: {extra}\nmissing: {missing}"
    )
