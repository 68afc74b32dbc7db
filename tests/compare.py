"""Comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone
from decimal import Decimal

import duckdb

from vaultframe.sources.schemas import BANK_TABLES

TABLES = BANK_TABLES


def duck_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every bank table registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.10g}")
    if isinstance(v, Decimal):
        return Decimal(v).normalize() if v != 0 else Decimal(0)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return Decimal(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalized(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def diff(spark_df, sql: str, data_dir: str, limit: int = 5) -> str | None:
    """Empty when the Spark result equals the SQL result as a multiset of rows."""
    s_cols, s_rows = spark_rows(spark_df)
    d_cols, d_rows = duck_rows(sql, data_dir)
    if s_cols != d_cols:
        return f"columns differ: spark {s_cols} sql {d_cols}"
    s, d = normalized(s_rows), normalized(d_rows)
    if s == d:
        return None
    only_s = list((s - d).elements())[:limit]
    only_d = list((d - s).elements())[:limit]
    return (f"{sum(s.values())} spark rows vs {sum(d.values())} sql rows; "
            f"only in spark: {only_s}; only in sql: {only_d}")
