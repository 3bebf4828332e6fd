"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "chain_snapshots", "feed_quotes", "spot_marks", "watch_requests", "check_history",
)


def data_root(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ...) below ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, np.generic):
        v = v.item()
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, list):
        return tuple(v)
    if isinstance(v, bool):
        return v
    return v


def _key_part(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, float)):
        return (1, f"{float(v):.4f}")
    if isinstance(v, dt.date):
        return (1, str(v)[:10] + ("" if str(v)[11:19] in ("", "00:00:00") else str(v)[10:26]))
    return (1, str(v))


def _key(row):
    return tuple(_key_part(v) for v in row)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)]


def frame_rows(pdf: pd.DataFrame) -> tuple[list[str], list[tuple]]:
    return list(pdf.columns), [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            # Infinities are equal, but their difference is not a number.
            return a == b or abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
        except (TypeError, ValueError):
            return False
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        if isinstance(a, dt.datetime) != isinstance(b, dt.datetime):
            return str(a)[:10] == str(b)[:10] and str(a)[11:19] in ("", "00:00:00") and str(b)[11:19] in ("", "00:00:00")
        return str(a)[:26] == str(b)[:26]
    return a == b


def compare(spark_df, root: str, sql: str, tol: float = 1e-9, max_bad: int = 0) -> list[str]:
    """Multiset comparison; returns a list of problems (empty when equal)."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = frame_rows(duckdb_frame(root, sql))
    problems = []
    if s_cols != d_cols:
        return [f"columns differ: {s_cols} vs {d_cols}"]
    if len(s_rows) != len(d_rows):
        problems.append(f"row count {len(s_rows)} vs {len(d_rows)}")
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    bad = 0
    for a, b in zip(s_sorted, d_sorted):
        if not all(_close(x, y, tol) for x, y in zip(a, b)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: {a} vs {b}")
    if bad > max_bad:
        problems.append(f"{bad} rows differ")
    elif bad:
        problems = [p for p in problems if not p.startswith("row differs")]
    return problems
