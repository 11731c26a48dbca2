"""Marts served to analysts: customers, order lines, product and customer activity.

Fact-side aggregates are computed before joining to the dimensions, so the
join sees one row per group instead of one per fact row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dimensions import CUSTOMER_DIM_COLUMNS

SUM_TYPE = "decimal(38,0)"


def customer_mart(history: DataFrame) -> DataFrame:
    """Current customer versions."""
    return history.filter("is_current").select(*CUSTOMER_DIM_COLUMNS)


def order_mart(fact: DataFrame) -> DataFrame:
    """Fact lines with both surrogate keys resolved, and unit price.

    The fact resolves surrogate keys from the business keys it carries, so
    a resolved row's customer_id and product_id are those of its dimension
    rows and no join back to the dimensions is needed.  `price_per_unit` is
    the order total over the line quantity, NULL for a zero or NULL quantity.
    """
    resolved = fact.filter(F.col("customer_sk").isNotNull() & F.col("product_sk").isNotNull())
    return resolved.select(
        "order_id", "order_item_id", "customer_id", "product_id", "order_date", "quantity", "total_amount",
        F.when(F.col("quantity") != 0, F.col("total_amount").cast("double") / F.col("quantity"))
        .alias("price_per_unit"),
    )


def product_mart(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Daily distinct orders, units and revenue per product; unsold products kept."""
    daily = fact.filter(F.col("product_sk").isNotNull()).groupBy("product_sk", "order_date").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").alias("total_quantity_sold"),
        F.sum("total_amount").cast(SUM_TYPE).alias("total_revenue"),
    )
    joined = products.select("product_sk", "product_id", "product_name", "category").join(
        daily, "product_sk", "left")
    return joined.select(
        "product_id", "product_name", "category",
        F.col("order_date").alias("sales_date"),
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.col("total_quantity_sold").cast("bigint"),
        "total_revenue",
    )


def customer_activity_mart(history: DataFrame, fact: DataFrame) -> DataFrame:
    """Daily distinct orders, spend and mean line total per customer version.

    Versions with equal id, name and city share rows.  An order's lines all
    carry one surrogate key, so per-key distinct order counts add up exactly.
    """
    daily = fact.filter(F.col("customer_sk").isNotNull()).groupBy("customer_sk", "order_date").agg(
        F.count_distinct("order_id").alias("_orders"),
        F.sum("total_amount").alias("_spent"),
        F.count("total_amount").alias("_n"),
    )
    joined = history.select("customer_sk", "customer_id", "name", "city").join(daily, "customer_sk", "left")
    return joined.groupBy("customer_id", "name", "city", F.col("order_date").alias("activity_date")).agg(
        F.coalesce(F.sum("_orders"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.sum("_spent").cast(SUM_TYPE).alias("total_spent"),
        (F.sum("_spent").cast("double") / F.sum("_n")).alias("avg_order_value"),
    )


def category_daily_sales(products: DataFrame, fact: DataFrame) -> DataFrame:
    """Daily units, distinct orders and line revenue per product category."""
    lines = fact.filter(F.col("product_sk").isNotNull()).join(
        products.select("product_sk", "category"), "product_sk")
    return lines.groupBy("category", "order_date").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("total_amount").cast(SUM_TYPE).alias("revenue"),
    )
