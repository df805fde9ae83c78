"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ["mm_feed", "mm_facts", "mm_audit", "mm_alerts", "mm_daily", "mm_drops"]


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return float(v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else (f"{x:020.6f}" if isinstance(x, float) else str(x))) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df, folder: str, sql: str, max_report: int = 5) -> str | None:
    """None when equal; otherwise a short description of the difference."""
    cols, expected = duckdb_rows(folder, sql)
    got_cols = spark_df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return f"columns differ: spark {got_cols} vs sql {cols}"
    got = normalized(spark_df.collect())
    exp = normalized(expected)
    if len(got) != len(exp):
        extra = set(got) - set(exp)
        missing = set(exp) - set(got)
        return f"row count {len(got)} vs {len(exp)}; only spark {list(extra)[:max_report]}; only sql {list(missing)[:max_report]}"
    bad = [(g, e) for g, e in zip(got, exp) if not _rows_close(g, e)]
    if bad:
        return f"{len(bad)} rows differ, e.g. {bad[:max_report]}"
    return None


def _rows_close(a, b) -> bool:
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, float):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-6):
                return False
        elif x != y:
            return False
    return True
