"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

FEED_TABLES = ("customer_feed", "product_feed", "order_feed", "order_item_feed", "activity_feed")


def duckdb_on(feeds_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in FEED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(feeds_dir, t + '.parquet')}')")
    return con


def _canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, float, int)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return f
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_canon(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_canon(x) for x in v)
    return str(v)


def _sort_key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def _close(a, b, rel=1e-6):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def diff_rows(spark_rows, duck_rows, columns, limit=5):
    """Empty list when the two row bags match; otherwise a few differences."""
    a = sorted((tuple(_canon(v) for v in r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(_canon(v) for v in r) for r in duck_rows), key=_sort_key)
    problems = []
    if len(a) != len(b):
        problems.append(f"row count spark={len(a)} duckdb={len(b)}")
        sa, sb = set(a), set(b)
        problems += [f"only spark: {r}" for r in list(sa - sb)[:limit]]
        problems += [f"only duckdb: {r}" for r in list(sb - sa)[:limit]]
        return problems
    for ra, rb in zip(a, b):
        if not _close(ra, rb):
            problems.append(f"spark {ra} != duckdb {rb}")
            if len(problems) >= limit:
                break
    return problems


def compare(spark_df, con, sql):
    cols = spark_df.columns
    spark_rows = spark_df.collect()
    rel = con.execute(sql)
    duck_cols = [d[0] for d in rel.description]
    duck_rows = rel.fetchall()
    problems = []
    if duck_cols != cols:
        problems.append(f"columns spark={cols} duckdb={duck_cols}")
    return problems + diff_rows(spark_rows, duck_rows, cols)
