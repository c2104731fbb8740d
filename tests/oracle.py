"""Compare a Spark report with its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "raw_ticks",
    "clean_ticks",
    "token_master",
    "norm_baseline",
    "holiday_list",
    "replica_increments",
    "bar_log",
    "bar_log_ticks",
    "alert_log",
    "dump_pieces",
)


def duckdb_views(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain(value):
    if value is None:
        return None
    if isinstance(value, float) and np.isnan(value):
        return None
    if isinstance(value, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(value)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.to_pydatetime()
    if value is pd.NaT:
        return None
    if isinstance(value, dt.date):
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, (np.integer,)):
        return int(value)
    if isinstance(value, (np.floating, float)):
        return round(float(value), 6)
    if isinstance(value, (np.bool_,)):
        return bool(value)
    if isinstance(value, (list, tuple, np.ndarray)):
        return tuple(_plain(v) for v in value)
    return value


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        out.append(tuple(_plain(v) for v in rec))
    return sorted(out, key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0) for v in r))


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    pdf = pd.DataFrame([r.asDict() for r in rows], columns=df.columns, dtype=object)
    return list(df.columns), rows_of(pdf)


def duckdb_rows(sql: str, tables_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb_views(tables_dir)
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    data = cur.fetchall()
    pdf = pd.DataFrame(data, columns=cols, dtype=object)
    return cols, rows_of(pdf)


def compare(df, sql: str, tables_dir: str) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, tables_dir)
    if s_cols != d_cols:
        return f"columns differ: spark={s_cols} sql={d_cols}"
    if s_rows != d_rows:
        s_set, d_set = set(s_rows), set(d_rows)
        only_s = sorted(s_set - d_set, key=str)[:3]
        only_d = sorted(d_set - s_set, key=str)[:3]
        return f"rows differ: spark={len(s_rows)} sql={len(d_rows)} only_spark={only_s} only_sql={only_d}"
    return None
