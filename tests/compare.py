"""Helpers for comparing a Spark result with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duckdb_over(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table in `data_dir`, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = list(rel.columns)
    return cols, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def diff(spark_df, con, sql: str, ordered: bool = False) -> str | None:
    """None when the two results hold the same rows (as multisets unless `ordered`), else a report."""
    scols, srows = rows_of_spark(spark_df)
    dcols, drows = rows_of_sql(con, sql)
    if scols != dcols:
        return f"columns differ: spark {scols} vs sql {dcols}"
    if not ordered:
        srows, drows = sorted(srows, key=_key), sorted(drows, key=_key)
    if srows == drows:
        return None
    sset, dset = set(srows), set(drows)
    only_s = [r for r in srows if r not in dset][:5]
    only_d = [r for r in drows if r not in sset][:5]
    return f"rows differ: {len(srows)} vs {len(drows)}; only spark {only_s}; only sql {only_d}"


def plan_text(df) -> str:
    """The physical plan of a DataFrame."""
    return df._jdf.queryExecution().executedPlan().toString()
