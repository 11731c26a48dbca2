"""Statistical anomaly rules over the order fact and customer activity.

Thresholds are one-row aggregates (mean and sample deviation), so each rule
is a single pass to aggregate plus a filter against a scalar; no row is
shipped anywhere but its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ids import stable_id
from .numbering import with_row_number

ANOMALY_COLUMNS = [
    "anomaly_type", "business_key", "order_item_id", "metric_value", "threshold_value",
    "anomaly_flag", "anomaly_reason",
]
LOG_COLUMNS = ["anomaly_id", *ANOMALY_COLUMNS, "detected_at"]
METRIC_TYPE = "decimal(18,0)"

HIGH_ORDER_VALUE = ("HIGH_ORDER_VALUE", "total_amount", 1.5, "Order value anomaly")
HIGH_QUANTITY = ("HIGH_QUANTITY", "quantity", 2.0, "Quantity anomaly")
TOP_ORDERS = ("TOP_10_PERCENT_ORDERS", "Top 10% highest orders")
HIGH_ACTIVITY = ("HIGH_CUSTOMER_ACTIVITY", 2.0, "Customer activity anomaly")
ORDER_RULES = (HIGH_ORDER_VALUE[0], HIGH_QUANTITY[0], TOP_ORDERS[0])


def _stats(metric, flat_factor: float, k: float = 2.0):
    m = F.col(metric).cast("double")
    mean, sd = F.avg(m), F.stddev_samp(m)
    threshold = F.when(sd.isNull() | (sd == 0), mean * flat_factor).otherwise(mean + k * sd)
    return F.count(m), mean, sd, threshold


def sigma_thresholds(fact: DataFrame) -> DataFrame:
    """Mean, sample deviation and threshold of order value and quantity.

    Both metrics come from one aggregation pass; the result has one row per
    metric.
    """
    rows = []
    aggs = []
    for i, (_, metric, factor, _) in enumerate((HIGH_ORDER_VALUE, HIGH_QUANTITY)):
        n, mean, sd, thr = _stats(metric, factor)
        aggs += [n.alias(f"n{i}"), mean.alias(f"mean{i}"), sd.alias(f"sd{i}"), thr.alias(f"thr{i}")]
        rows.append(F.struct(F.lit(metric).alias("metric"), F.col(f"n{i}").alias("n"),
                             F.col(f"mean{i}").alias("mean"), F.col(f"sd{i}").alias("stddev"),
                             F.col(f"thr{i}").alias("threshold")))
    return fact.agg(*aggs).select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _flag(rows: DataFrame, metric: str, threshold, anomaly_type: str, reason: str,
          key: str, item_col) -> DataFrame:
    return rows.filter(F.col(metric).cast("double") > threshold).select(
        F.lit(anomaly_type).alias("anomaly_type"),
        F.col(key).alias("business_key"),
        item_col.alias("order_item_id"),
        F.col(metric).cast(METRIC_TYPE).alias("metric_value"),
        threshold.cast(METRIC_TYPE).alias("threshold_value"),
        F.lit("YES").alias("anomaly_flag"),
        F.lit(reason).alias("anomaly_reason"),
    )


def _sigma_rule(fact: DataFrame, rule) -> DataFrame:
    anomaly_type, metric, factor, reason = rule
    threshold = fact.agg(_stats(metric, factor)[3]).scalar()
    return _flag(fact, metric, threshold, anomaly_type, reason, "order_id", F.col("order_item_id"))


def high_order_value(fact: DataFrame) -> DataFrame:
    """Fact rows whose order total is above mean + 2 sigma (or 1.5 x mean)."""
    return _sigma_rule(fact, HIGH_ORDER_VALUE)


def high_quantity(fact: DataFrame) -> DataFrame:
    """Fact rows whose quantity is above mean + 2 sigma (or 2 x mean)."""
    return _sigma_rule(fact, HIGH_QUANTITY)


def top_decile_orders(fact: DataFrame, tiles: int = 10) -> DataFrame:
    """The first ceil(n / tiles) fact rows by order total, highest first.

    Ties are broken by order id, then line id with NULL first, so the cut
    is deterministic.  Rows are numbered by a distributed global row number.
    """
    anomaly_type, reason = TOP_ORDERS
    keyed = fact.select("order_id", "order_item_id", "total_amount")
    order = [F.desc("total_amount"), F.asc("order_id"), F.asc_nulls_first("order_item_id")]
    numbered = with_row_number(keyed, order, "_pos")
    n = numbered.agg(F.coalesce(F.max("_pos"), F.lit(0))).scalar()
    cut = F.ceil(n / F.lit(tiles))
    return numbered.filter(F.col("_pos") <= cut).select(
        F.lit(anomaly_type).alias("anomaly_type"),
        F.col("order_id").alias("business_key"),
        F.col("order_item_id"),
        F.col("total_amount").cast(METRIC_TYPE).alias("metric_value"),
        F.lit(None).cast(METRIC_TYPE).alias("threshold_value"),
        F.lit("YES").alias("anomaly_flag"),
        F.lit(reason).alias("anomaly_reason"),
    )


def high_customer_activity(activity: DataFrame) -> DataFrame:
    """Customers whose event count is above mean + 2 sigma across customers."""
    anomaly_type, factor, reason = HIGH_ACTIVITY
    counts = activity.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"))
    threshold = counts.agg(_stats("events", factor)[3]).scalar()
    flagged = _flag(counts, "events", threshold, anomaly_type, reason, "customer_id",
                    F.lit(None).cast("string"))
    return flagged.drop("order_item_id")


def anomaly_log_rows(fact: DataFrame, activity: DataFrame, run_ts) -> DataFrame:
    """All rule hits with a deterministic id and the detection time."""
    hits = (
        high_order_value(fact)
        .unionByName(high_quantity(fact))
        .unionByName(top_decile_orders(fact))
        .unionByName(high_customer_activity(activity).withColumn("order_item_id", F.lit(None).cast("string")))
    )
    return hits.select(
        stable_id("anomaly_type", "business_key", "order_item_id").alias("anomaly_id"),
        *ANOMALY_COLUMNS,
        F.lit(run_ts).cast("timestamp_ntz").alias("detected_at"),
    )


def append_unseen(log: DataFrame, new_rows: DataFrame) -> DataFrame:
    """Rows of `new_rows` whose anomaly id is not in `log` yet."""
    return new_rows.join(log.select("anomaly_id"), "anomaly_id", "left_anti")


def anomaly_mart(log: DataFrame) -> DataFrame:
    """The log with `anomaly_indicator`: 1 when the flag is exactly YES."""
    return log.withColumn(
        "anomaly_indicator", F.when(F.col("anomaly_flag") == "YES", 1).otherwise(0).cast("int"))


def anomaly_monitor(mart: DataFrame) -> DataFrame:
    """Hits, distinct keys and the largest metric per anomaly type."""
    return mart.groupBy("anomaly_type").agg(
        F.sum("anomaly_indicator").cast("bigint").alias("hits"),
        F.count_distinct("business_key").alias("distinct_keys"),
        F.max("metric_value").alias("max_metric"),
    )


def anomaly_trend_daily(mart: DataFrame, fact: DataFrame) -> DataFrame:
    """Hits per anomaly type and day: by day of detection, and by day of the order for order rules.

    An order without a date counts under a null day.
    """
    hits = F.sum("anomaly_indicator").cast("bigint").alias("hits")
    detected = mart.groupBy("anomaly_type", F.lit("detection").alias("day_of"), F.to_date("detected_at").alias("day")).agg(hits)
    dates = fact.groupBy(F.col("order_id").alias("business_key")).agg(F.max("order_date").alias("day"))
    ordered = mart.filter(F.col("anomaly_type") != HIGH_ACTIVITY[0]).join(dates, "business_key", "left").groupBy(
        "anomaly_type", F.lit("order").alias("day_of"), "day").agg(hits)
    return detected.unionByName(ordered)
