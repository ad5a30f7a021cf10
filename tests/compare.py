"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ["daily_bars", "ticks", "intraday_polls", "analyst_flags", "events", "lineitem", "symbols", "embeddings"]


def duckdb_result(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows (NULL as None, NaN as NaN) of ``sql`` over the tables."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.value // 1000
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and getattr(v, "ndim", 0) > 0):
        return tuple(_norm(x) for x in list(v))
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _sorted(rows: list[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, duck: tuple[list[str], list[tuple]], ordered: bool = False) -> None:
    cols = spark_df.columns
    names, duck_rows = duck
    missing = [c for c in cols if c not in names]
    assert not missing, f"oracle lacks columns {missing}"
    idx = [names.index(c) for c in cols]
    a = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    b = [tuple(_norm(r[i]) for i in idx) for r in duck_rows]
    if not ordered:
        a, b = _sorted(a), _sorted(b)
    assert len(a) == len(b), f"row count differs: spark {len(a)} vs oracle {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not _close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: spark {bad[0][0]} vs oracle {bad[0][1]}"


def _close(x: tuple, y: tuple) -> bool:
    if len(x) != len(y):
        return False
    for u, v in zip(x, y):
        if isinstance(u, float) and isinstance(v, float):
            if not math.isclose(u, v, rel_tol=1e-7, abs_tol=1e-9):
                return False
        elif isinstance(u, (int, float)) and isinstance(v, (int, float)) and not isinstance(u, bool):
            if not math.isclose(float(u), float(v), rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif u != v:
            return False
    return True
