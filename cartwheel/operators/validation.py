"""Deduplicate-then-validate, and the insert-only merge into validated tables.

Per key only the newest raw row survives (latest load time, then greater
source file, then the remaining fields in column order).  The survivor must
pass the entity's rules; a key whose survivor fails has no validated row even
when an older row would pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..schemas import ENTITIES, LOAD_TS, SOURCE_FILE
from ..sources import tables
from .dedup import newest_per_key


def survivors(raw: DataFrame, entity: str, per_increment: bool = False) -> DataFrame:
    """Newest raw row per key, or per key and load time when `per_increment`.

    Keys seldom repeat, so rows are dealt out by key before they are sorted:
    combining them in the large tasks that read a feed saves little, and spills.
    """
    e = ENTITIES[entity]
    raw = raw.select(*e.raw_columns).repartition(e.key)
    if per_increment:
        return newest_per_key(raw, [e.key, LOAD_TS], [SOURCE_FILE, *e.columns[1:]])
    return newest_per_key(raw, [e.key], [LOAD_TS, SOURCE_FILE, *e.columns[1:]])


def with_rule_results(rows: DataFrame, entity: str) -> DataFrame:
    """Adds `_passes` and `_failed_rules` (array of rule indexes that fail)."""
    e = ENTITIES[entity]
    fails = [
        F.when(~F.coalesce(r.check(), F.lit(False)), F.lit(i)) for i, r in enumerate(e.rules)
    ]
    return rows.withColumns({
        "_failed_rules": F.filter(F.array(*fails), lambda x: x.isNotNull()),
        "_passes": e.passes(),
    })


def passing(rows: DataFrame, entity: str) -> DataFrame:
    return rows.filter(ENTITIES[entity].passes())


def validate(raw: DataFrame, entity: str) -> DataFrame:
    """The validated table of one batch: passing survivors, validated columns."""
    e = ENTITIES[entity]
    return passing(survivors(raw, entity), entity).select(*e.validated_columns)


def merge_insert_only(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows of `source` whose key (NULL-safe) is not yet in `target`."""
    cond = None
    t = target.select(*[F.col(k).alias(f"_t_{k}") for k in keys])
    for k in keys:
        c = source[k].eqNullSafe(t[f"_t_{k}"])
        cond = c if cond is None else cond & c
    return source.join(t, cond, "left_anti")


def insert_unseen(rows: DataFrame, table: str, batch: int, key: str, same: Sequence[str] | None = None) -> DataFrame:
    """Adds to `table`, as `batch`, the `rows` whose columns `same` (the key by default) are new; returns the added rows.

    Only the buckets of the keys in `rows` are read.
    """
    spark, rows = rows.sparkSession, rows.persist()
    prior = tables.read_batches(spark, table, rows.schema, before=batch, buckets=tables.buckets_in(rows, key))
    tables.write_batch(merge_insert_only(prior, rows, same or [key]), table, batch, bucket_by=key)
    rows.unpersist()
    return tables.read_batches(spark, table, rows.schema, after=batch - 1, before=batch + 1)
