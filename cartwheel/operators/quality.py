"""Data quality governance: exception log, referential integrity, reconciliation
and delivery profiles of the raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import stable_id
from ..schemas import EDGES, ENTITIES, LOAD_TS, REFERENCE, VALUE_CHECK
from .validation import survivors, with_rule_results

EXCEPTION_COLUMNS = [
    "error_id", "source_table", "business_key", "error_type", "failed_column", "error_message", "error_record",
]


def _record_json(cols: list[str]):
    return F.to_json(F.struct(*[F.col(c) for c in cols]),
                     {"ignoreNullFields": "false", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"})


def _with_error_id(df: DataFrame) -> DataFrame:
    return df.select(
        stable_id("source_table", "error_type", "failed_column", "business_key", "error_record").alias("error_id"),
        "source_table", "business_key", "error_type", "failed_column", "error_message", "error_record")


def load_exceptions(quarantined: DataFrame) -> DataFrame:
    """One VALUE_CHECK row per quarantined record and failing field."""
    exploded = quarantined.select(
        F.col("entity").alias("source_table"), F.col("record_key").alias("business_key"),
        F.explode("failed_columns").alias("failed_column"), F.col("raw_record").alias("error_record"))
    return _with_error_id(exploded.select(
        "source_table", "business_key", F.lit(VALUE_CHECK).alias("error_type"), "failed_column",
        F.concat(F.col("failed_column"), F.lit(" does not convert to its type")).alias("error_message"),
        "error_record"))


def validation_exceptions(raw: DataFrame, entity: str, per_increment: bool = False) -> DataFrame:
    """One row per surviving newest row (of each load time when `per_increment`) and failed rule."""
    return _with_error_id(_failed_rules(survivors(raw, entity, per_increment), entity))


def _failed_rules(winners: DataFrame, entity: str) -> DataFrame:
    e = ENTITIES[entity]
    checked = with_rule_results(winners, entity).filter(~F.col("_passes"))
    rules = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(r.column).alias("column"),
                               F.lit(r.error_type).alias("type"), F.lit(r.message).alias("message"))
                      for i, r in enumerate(e.rules)])
    failed = F.filter(rules, lambda r: F.array_contains(F.col("_failed_rules"), r["i"]))
    rows = checked.select(
        F.col(e.key).alias("business_key"), _record_json(e.raw_columns).alias("error_record"),
        F.col(LOAD_TS).alias("landed_at"), F.explode(failed).alias("_r"))
    return rows.select(
        F.lit(entity).alias("source_table"), "business_key", F.col("_r.type").alias("error_type"),
        F.col("_r.column").alias("failed_column"), F.col("_r.message").alias("error_message"), "error_record",
        "landed_at")


_CONTENT = ["source_table", "business_key", "error_type", "failed_column", "error_record", "landed_at"]


def increment_load_exceptions(quarantined: DataFrame, entity: str, batch_id: int) -> DataFrame:
    """Failed conversions of the records that one batch brought.

    Records landed several times count each time.  Copies are numbered and
    carry their batch, so ids are distinct and a retry gives the same ones.
    """
    skipped = quarantined.select(
        F.lit(entity).alias("source_table"), F.col("record_key").alias("business_key"),
        F.lit(VALUE_CHECK).alias("error_type"), F.explode("failed_columns").alias("failed_column"),
        F.col("raw_record").alias("error_record"), "landed_at")
    copies = skipped.groupBy(*_CONTENT).agg(F.count(F.lit(1)).alias("_n")).select(
        *_CONTENT, F.explode(F.sequence(F.lit(1).cast("bigint"), "_n")).alias("_copy"))
    return copies.select(stable_id(*_CONTENT, F.lit(batch_id), "_copy").alias("error_id"), *_CONTENT)


def increment_rule_exceptions(winners: DataFrame, entity: str) -> DataFrame:
    """Rules that the newest rows of each key and load time fail."""
    failed = _failed_rules(winners, entity)
    return failed.select(stable_id(*_CONTENT).alias("error_id"), *_CONTENT)


def increment_exceptions(quarantined: DataFrame, raw: DataFrame, entity: str, batch_id: int = 0) -> DataFrame:
    """Failed conversions and rules of the records that one batch brought."""
    return increment_load_exceptions(quarantined, entity, batch_id).unionByName(
        increment_rule_exceptions(survivors(raw, entity, per_increment=True), entity))


def orphans(validated: dict[str, DataFrame]) -> DataFrame:
    """Validated child rows whose non-NULL foreign key names no validated parent.

    Output: edge, child_key, missing_key, plus the child table, foreign key
    column and the child row as JSON for the exception log.
    """
    parts = []
    for child, fk, parent in EDGES:
        c, p = ENTITIES[child], ENTITIES[parent]
        kids = validated[child].filter(F.col(fk).isNotNull())
        parents = validated[parent].select(F.col(p.key).alias(fk)).filter(F.col(fk).isNotNull())
        missing = kids.join(parents, fk, "left_anti")
        parts.append(missing.select(
            F.lit(f"{child}.{fk}").alias("edge"), F.col(c.key).alias("child_key"), F.col(fk).alias("missing_key"),
            F.lit(child).alias("_table"), F.lit(fk).alias("_column"),
            _record_json(c.validated_columns).alias("_record")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def referential_integrity_report(validated: dict[str, DataFrame]) -> DataFrame:
    return orphans(validated).select("edge", "child_key", "missing_key")


def reference_exceptions(orphan_rows: DataFrame) -> DataFrame:
    return _with_error_id(orphan_rows.select(
        F.col("_table").alias("source_table"), F.col("child_key").alias("business_key"),
        F.lit(REFERENCE).alias("error_type"), F.col("_column").alias("failed_column"),
        F.concat(F.col("edge"), F.lit(" names no validated parent: "), F.col("missing_key")).alias("error_message"),
        F.col("_record").alias("error_record")))


def exception_log(quarantined: dict[str, DataFrame], raw: dict[str, DataFrame],
                  validated: dict[str, DataFrame]) -> DataFrame:
    """Load, validation and reference exceptions of all entities, one log."""
    out = None
    for entity in ENTITIES:
        part = load_exceptions(quarantined[entity]).unionByName(validation_exceptions(raw[entity], entity))
        out = part if out is None else out.unionByName(part)
    return out.unionByName(reference_exceptions(orphans(validated)))


def exception_summary(log: DataFrame) -> DataFrame:
    return log.groupBy("source_table", "error_type", "failed_column").agg(
        F.count(F.lit(1)).alias("exceptions"), F.count_distinct("business_key").alias("distinct_keys"))


def reconciliation(converted: DataFrame, raw: DataFrame, entity: str) -> DataFrame:
    """Landed rows of one entity split into skipped, superseded, failed and accepted."""
    landed = converted.agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count(F.when(~F.col("_converts"), 1)).alias("skipped_on_load"))
    checked = with_rule_results(survivors(raw, entity), entity)
    keys = checked.agg(F.count(F.lit(1))).scalar()
    accepted = checked.agg(F.count(F.when(F.col("_passes"), 1))).scalar()
    return landed.select(
        F.lit(entity).alias("entity"), "feed_rows", "skipped_on_load",
        (F.col("feed_rows") - F.col("skipped_on_load") - keys).alias("superseded"),
        (keys - accepted).alias("failed_rules"),
        accepted.alias("accepted"))


def duplicate_profile(raw: DataFrame, entity: str) -> DataFrame:
    """Exact copies, re-sent records and changed keys of one raw feed.

    The feed is read once: rows are counted per whole row, then per record,
    then per key, each count carrying the ones before it.
    """
    e = ENTITIES[entity]
    whole = raw.groupBy(*e.raw_columns).agg(F.count(F.lit(1)).alias("_rows"))
    records = whole.groupBy(*e.columns).agg(F.sum("_rows").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))
    keys = records.groupBy(e.key).agg(
        F.sum("_rows").alias("_rows"), F.sum("_distinct").alias("_distinct"), F.count(F.lit(1)).alias("_versions"))
    known = F.col(e.key).isNotNull()

    def total(c: str):
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")

    return keys.agg(
        total("_rows").alias("rows"),
        total("_distinct").alias("distinct_rows"),
        total("_versions").alias("distinct_records"),
        F.count(F.when(known, 1)).alias("distinct_keys"),
        F.count(F.when(known & (F.col("_versions") >= 2), 1)).alias("changed_keys"),
    ).select(F.lit(entity).alias("entity"), "*")


def late_data_report(raw_orders: DataFrame, raw_activity: DataFrame) -> DataFrame:
    """Rows, late rows (over two days) and the largest delay per landing day."""
    days = raw_orders.select(F.lit("orders").alias("entity"), LOAD_TS, F.col("order_date").alias("_day")).unionByName(
        raw_activity.select(F.lit("user_activity").alias("entity"), LOAD_TS,
                            F.to_date("activity_time").alias("_day")))
    dated = days.filter(F.col("_day").isNotNull()).select(
        "entity", F.to_date(LOAD_TS).alias("landing_date"),
        F.datediff(F.to_date(LOAD_TS), F.col("_day")).alias("_delay"))
    return dated.groupBy("entity", "landing_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("_delay") > 2, 1)).alias("late_rows"),
        F.max("_delay").cast("int").alias("max_delay_days"))
