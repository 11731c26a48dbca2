"""Alerts on unusually high orders, raised by the micro-batch that validates them.

An increment is all orders accepted from one load time.  It has one limit:
mean + 2 sample deviations of the totals of all orders accepted up to and
including it.  Orders above the limit of their own increment alert; what
lands later changes nothing about them.

The files of one load time may come in several micro-batches.  So sums are
kept for each increment, and a batch judges again the increments from the
earliest that it touches.  Alerts are appended; one that no longer holds, as
its increment was not complete, is withdrawn in `<alerts>_withdrawn`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..schemas import LOAD_TS
from ..sources import tables
from .aggregates import latest, merge_sums
from .validate import CHANGE, difference, read_validated, standing

ALERT_DDL = ("order_id string, customer_id string, order_date date, total_amount decimal(10,2), "
             "threshold double, alerted_at timestamp_ntz")
#: Orders, their totals in cents and the squares of these, for each increment. Whole numbers keep the sums exact.
MOMENTS_DDL = f"{LOAD_TS} timestamp_ntz, orders bigint, cents decimal(38,0), squares decimal(38,0)"


def _moments(changed_orders: DataFrame) -> DataFrame:
    cents = (F.col("total_amount") * 100).cast("decimal(12,0)")
    sign = F.col(CHANGE).cast("decimal(1,0)")
    return changed_orders.groupBy(LOAD_TS).agg(
        F.sum(CHANGE).alias("orders"), F.sum(cents * sign).cast("decimal(38,0)").alias("cents"),
        F.sum(cents * cents * sign).cast("decimal(38,0)").alias("squares"))


def increment_limits(moments: DataFrame, deviations: float = 2.0, flat_factor: float = 1.5) -> DataFrame:
    """The limit of each increment, from the sums of all increments up to it.

    If the totals so far are all equal, or there is one only, the limit is `flat_factor` times the mean.
    The running sums pass through one task: one row for each load time, however many orders there are.
    """
    so_far = Window.orderBy(LOAD_TS).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n, cents, squares = (F.sum(c).over(so_far).cast("decimal(38,0)") for c in ("orders", "cents", "squares"))
    sums = moments.select(LOAD_TS, n.alias("n"), cents.alias("cents"), (n * squares - cents * cents).cast("double").alias("spread"))
    count, mean = F.col("n").cast("double"), F.col("cents").cast("double") / F.col("n").cast("double") / 100
    deviation = F.sqrt(F.col("spread") / (count * (count - 1))) / 100
    return sums.filter("n > 0").select(
        LOAD_TS, F.when(F.col("spread") > 0, mean + deviations * deviation).otherwise(mean * flat_factor).alias("threshold"))


def alert_on_orders(spark: SparkSession, changed: DataFrame, batch_id: int, orders: str, alerts: str) -> None:
    """Brings `alerts` up to date with a micro-batch whose `changed` rows are written to the validated `orders`.

    To be called as `on_changed` of `stream_validate`. A retried batch writes the same again.
    """
    sums = f"{alerts}_moments"
    merge_sums(spark, sums, batch_id, _moments(changed), [LOAD_TS], MOMENTS_DDL)
    since = changed.agg(F.min(LOAD_TS)).first()[0]
    if since is None:
        return
    limits = increment_limits(latest(spark, sums, MOMENTS_DDL)).filter(F.col(LOAD_TS) >= F.lit(since))
    judged = read_validated(spark, orders, "orders").filter(F.col(LOAD_TS) >= F.lit(since)).join(limits, LOAD_TS)
    high = judged.filter(F.col("total_amount").cast("double") > F.col("threshold")).select(
        "order_id", "customer_id", "order_date", "total_amount", "threshold", F.col(LOAD_TS).alias("alerted_at"))
    before = read_alerts(spark, alerts, before=batch_id).filter(F.col("alerted_at") >= F.lit(since))
    changes = difference(high, before).persist()
    for sign, table in ((1, alerts), (-1, f"{alerts}_withdrawn")):
        tables.write_batch(changes.filter(F.col(CHANGE) == sign).drop(CHANGE), table, batch_id)
    changes.unpersist()


def read_alerts(spark: SparkSession, alerts: str, before: int | None = None) -> DataFrame:
    """The alerts that stand, optionally as of the batches before one; none before the first batch."""
    rows, withdrawn = (tables.read_batches(spark, table, StructType.fromDDL(ALERT_DDL), before=before)
                       for table in (alerts, f"{alerts}_withdrawn"))
    return standing(rows, withdrawn, "order_id")
