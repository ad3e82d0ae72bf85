"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parent.parent / "vantage" / "plans" / "sql"


def duckdb_connection(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(Path(tables_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return float(v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((0, f"{v:.6g}"))
        else:
            out.append((0, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def compare(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> list[str]:
    """Differences between a Spark DataFrame and a DuckDB query (empty when equal)."""
    rel = con.sql(sql)
    expected_cols = list(rel.columns)
    expected = [tuple(_norm(v) for v in r) for r in rel.fetchall()]
    got_cols = spark_df.columns
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    problems = []
    if [c.lower() for c in got_cols] != [c.lower() for c in expected_cols]:
        problems.append(f"columns {got_cols} != {expected_cols}")
        return problems
    if len(got) != len(expected):
        problems.append(f"row count {len(got)} != {len(expected)}")
    got.sort(key=_key)
    expected.sort(key=_key)
    for g, e in zip(got, expected):
        if not all(_close(a, b) for a, b in zip(g, e)):
            problems.append(f"row {g} != {e}")
            if len(problems) > 5:
                break
    return problems
