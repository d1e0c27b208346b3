"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("submission", "reporting_owner", "nonderiv_trans", "filing_archives", "documents", "pages")


def duckdb_frame(tables_dir: str, statement: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        if os.path.exists(f"{tables_dir}/{t}.parquet"):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con.execute(statement).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v).tz_localize(None) if getattr(v, "tzinfo", None) else pd.Timestamp(v))
    if isinstance(v, (pd.Timestamp,)):
        return str(v)
    return v


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in df[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm(v.item() if hasattr(v, "item") else v) for v in rec))
    return rows


def _key(row: tuple):
    return tuple(
        (0, "") if v is None else (1, f"{v:.9e}") if isinstance(v, float) else (2, str(v)) for v in row
    )


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        a, b = float(a), float(b)
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def mismatches(spark_df, expected: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between a Spark DataFrame and expected rows, as text."""
    got = spark_df.toPandas()
    columns = list(expected.columns)
    problems = []
    if list(got.columns) != columns:
        problems.append(f"columns {list(got.columns)} != {columns}")
        common = [c for c in columns if c in got.columns]
        columns = common
    a = sorted(_rows(got, columns), key=_key)
    b = sorted(_rows(expected, columns), key=_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for ra, rb in zip(a, b):
        if not all(_close(x, y) for x, y in zip(ra, rb)):
            problems.append(f"{ra} != {rb}")
            if len(problems) >= limit:
                break
    return problems
