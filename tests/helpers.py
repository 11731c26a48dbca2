"""Small builders for hand-written test frames."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwheel.schemas import ENTITIES

T0 = dt.datetime(2024, 1, 1, 2, 0, 0)


def ts(days: int = 0, hours: int = 0, minutes: int = 0) -> dt.datetime:
    return T0 + dt.timedelta(days=days, hours=hours, minutes=minutes)


def feed(spark, entity, rows):
    """A landed feed frame: rows are (f1, f2, f3, f4, source_file, landed_at)."""
    e = ENTITIES[entity]
    ddl = ", ".join(f"{c} string" for c in e.columns) + ", source_file string, landed_at timestamp_ntz"
    return spark.createDataFrame(rows, ddl)


def raw(spark, entity, rows):
    """A typed raw frame from landed rows."""
    from cartwheel.operators.raw_load import load_raw

    return load_raw(feed(spark, entity, rows), entity)


def bag(df, *cols):
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=lambda t: tuple(
        (x is None, str(x)) for x in t))


def col_values(df, col):
    return sorted((r[col] for r in df.collect()), key=lambda x: (x is None, str(x)))


__all__ = ["F", "T0", "ts", "feed", "raw", "bag", "col_values"]
