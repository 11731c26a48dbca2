"""The order fact at line grain, and views derived from it.

The fact is rebuilt in full from validated orders and lines on every run, so
a rerun never duplicates rows.  `order_item_id` is carried as lineage, which
makes (order_id, order_item_id) a key of the fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FACT_COLUMNS = [
    "order_id", "order_item_id", "customer_id", "product_id", "customer_sk", "product_sk",
    "order_date", "quantity", "total_amount",
]
AMOUNT_TYPE = "decimal(18,0)"
FACT_DDL = (
    "order_id string, order_item_id string, customer_id string, product_id string, customer_sk bigint, "
    "product_sk bigint, order_date date, quantity bigint, total_amount decimal(18,0)")


def fact_lines(orders: DataFrame, items: DataFrame, customers: DataFrame, products: DataFrame,
               amount_scale: int = 0, previous: DataFrame | None = None) -> DataFrame:
    """Fact rows plus the unrounded `order_total`.

    Orders left-join their lines (an order without lines keeps one row with
    NULL line fields; lines of unvalidated orders drop out), then the current
    customer version and the product, each by business key.  Unresolved
    references give NULL surrogate keys.  The order total is rounded half away
    from zero to `amount_scale` decimals (whole units by default) and repeated
    on each line.  With `previous`, an earlier fact, an order keeps the
    customer version that it was resolved to there.
    """
    o = orders.select("order_id", "customer_id", "order_date", F.col("total_amount").alias("order_total"))
    i = items.select("order_item_id", "order_id", "product_id", "quantity")
    current = customers.filter("is_current").select("customer_id", "customer_sk")
    prods = products.select("product_id", "product_sk")
    lines = o.join(i, "order_id", "left")
    resolved = lines.join(current, "customer_id", "left").join(prods, "product_id", "left")
    if previous is not None:
        kept = previous.groupBy("order_id").agg(F.min("customer_sk").alias("_kept"))
        resolved = resolved.join(kept, "order_id", "left").withColumn("customer_sk", F.coalesce("_kept", "customer_sk"))
    amount_type = AMOUNT_TYPE if amount_scale == 0 else f"decimal(18,{int(amount_scale)})"
    return resolved.withColumn("total_amount", F.col("order_total").cast(amount_type)).select(
        *FACT_COLUMNS, "order_total")


def fact_orders(lines: DataFrame) -> DataFrame:
    return lines.select(*FACT_COLUMNS)


def allocated_order_lines(lines: DataFrame) -> DataFrame:
    """Each line's share of its order total, in proportion to quantity.

    A row without a quantity (an order without lines) keeps the whole total.
    Allocations of an order with lines sum to its total.
    """
    per_order = Window.partitionBy("order_id")
    share = F.col("order_total") * F.col("quantity") / F.sum("quantity").over(per_order)
    amount = F.when(F.col("quantity").isNull(), F.col("order_total")).otherwise(share)
    return lines.select(
        "order_id", "order_item_id", "product_id", "quantity",
        amount.cast("double").alias("allocated_amount"),
    )


def point_in_time_customers(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact row with the customer version in force on its order date.

    The version whose [effective_start, effective_end) holds the order date
    at midnight wins; failing that the customer's earliest version; without
    a version or an order date the version fields are NULL.  Both lookups are
    equi-joins on the customer key with a range condition on the small
    version side.
    """
    f = fact.select("order_id", "order_item_id", "customer_id", "order_date").withColumn(
        "_at", F.col("order_date").cast("timestamp_ntz"))
    v = history.select(
        F.col("customer_id").alias("_v_id"), F.col("effective_start").alias("_v_start"),
        F.col("effective_end").alias("_v_end"), F.col("name").alias("_v_name"), F.col("city").alias("_v_city"))
    within = (f["customer_id"] == v["_v_id"]) & (v["_v_start"] <= f["_at"]) & (
        v["_v_end"].isNull() | (f["_at"] < v["_v_end"]))
    matched = f.join(v, within, "left")
    earliest = history.groupBy("customer_id").agg(
        F.min(F.struct("effective_start", "name", "city")).alias("_e")).select(
        F.col("customer_id").alias("_e_id"), F.col("_e.effective_start").alias("_e_start"),
        F.col("_e.name").alias("_e_name"), F.col("_e.city").alias("_e_city"))
    both = matched.join(earliest, matched["customer_id"] == earliest["_e_id"], "left")
    found = F.col("_v_id").isNotNull()
    dated = F.col("order_date").isNotNull()
    def pick(a: str, b: str):
        return F.when(dated, F.when(found, F.col(a)).otherwise(F.col(b)))
    return both.select(
        "order_id", "order_item_id", "customer_id",
        pick("_v_start", "_e_start").alias("version_start"),
        pick("_v_name", "_e_name").alias("name"),
        pick("_v_city", "_e_city").alias("city"),
    )


def allocated_line_context(lines: DataFrame) -> DataFrame:
    """Allocated amounts of real lines, with their product key and order date."""
    share = F.col("order_total") * F.col("quantity") / F.sum("quantity").over(Window.partitionBy("order_id"))
    return lines.filter(F.col("quantity").isNotNull()).select(
        "product_sk", "order_date", share.cast("double").alias("allocated_amount"))


def described_fact(fact: DataFrame, history: DataFrame, products: DataFrame) -> DataFrame:
    """The fact with the customer version and the product that each row resolves to."""
    versions = history.select("customer_sk", F.col("effective_start").alias("version_start"), "name", "city")
    goods = products.select("product_sk", "product_name", "category", "price")
    return fact.join(versions, "customer_sk", "left").join(goods, "product_sk", "left").select(
        "order_id", "order_item_id", "customer_id", "product_id", "order_date", "quantity", "total_amount",
        "version_start", "name", "city", "product_name", "category", "price")
