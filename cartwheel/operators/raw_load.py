"""Typed raw load with quarantine of unconvertible records.

A landed record converts when each non-NULL field matches its type.  Records
that convert go to the raw table; the others go to the quarantine with the
names of the failing fields, so raw rows plus quarantined rows always equal
the landed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.parsing import clean_text, normalize_key, typed
from ..schemas import ENTITIES, LOAD_TS, SOURCE_FILE

_FAILED = "_failed_columns"
QUARANTINE_DDL = (
    "entity string, record_key string, failed_columns array<string>, raw_record string, source_file string, "
    "landed_at timestamp_ntz")


def convert(feed: DataFrame, entity: str, normalize_keys: bool = True) -> DataFrame:
    """Landed rows with typed fields, landing time and conversion results.

    Output: the entity's raw columns plus `_converts` (every non-NULL field
    matches its type), `_failed_columns` (names of the failing fields, in
    schema order), `_raw_record` (the untouched landed row as JSON, NULLs
    kept) and `_record_key` (the normalised first field).  The last three are
    only evaluated for rows that reach the quarantine.  With `normalize_keys`
    off, keys keep their landed spelling, so '12.0' and '12' stay different
    keys, as text comparison of the landed files would have them.
    """
    e = ENTITIES[entity]
    cleaned = {c: clean_text(F.col(c)) for c in e.columns}
    values = {c: typed(kind, cleaned[c]) if normalize_keys or kind != "key" else cleaned[c]
              for c, kind in e.fields}
    checked = [c for c, kind in e.fields if kind not in ("key", "text")]
    fails = {c: cleaned[c].isNotNull() & values[c].isNull() for c in checked}
    converts = F.lit(True)
    for c in checked:
        converts = converts & ~fails[c]
    failed = F.array_compact(F.array(*[F.when(fails[c], F.lit(c)) for c in checked])) if checked else \
        F.array().cast("array<string>")
    raw_json = F.to_json(
        F.struct(*[F.col(c) for c in e.columns], F.col("source_file"), F.col("landed_at")),
        {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
    )
    return feed.select(
        *[values[c].alias(c) for c in e.columns],
        F.col("landed_at").cast("timestamp_ntz").alias(LOAD_TS),
        F.col("source_file").alias(SOURCE_FILE),
        converts.alias("_converts"),
        failed.alias(_FAILED),
        raw_json.alias("_raw_record"),
        normalize_key(cleaned[e.key]).alias("_record_key"),
        F.col("landed_at").cast("timestamp_ntz").alias("_landed_at"),
    )


def raw_table(converted: DataFrame, entity: str) -> DataFrame:
    """Rows that convert, with the raw table's columns."""
    e = ENTITIES[entity]
    return converted.filter("_converts").select(*e.raw_columns)


def quarantine(converted: DataFrame, entity: str) -> DataFrame:
    """Rows that fail conversion, with the failing fields and the landed row."""
    return converted.filter(~F.col("_converts")).select(
        F.lit(entity).alias("entity"),
        F.col("_record_key").alias("record_key"),
        F.col(_FAILED).alias("failed_columns"),
        F.col("_raw_record").alias("raw_record"),
        F.col(SOURCE_FILE).alias("source_file"),
        F.col("_landed_at").alias("landed_at"),
    )


def load_raw(feed: DataFrame, entity: str, normalize_keys: bool = True) -> DataFrame:
    return raw_table(convert(feed, entity, normalize_keys), entity)
