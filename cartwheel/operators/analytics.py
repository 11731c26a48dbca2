"""Customer and product analytics over the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .anomalies import HIGH_ACTIVITY, ORDER_RULES
from .marts import SUM_TYPE
from .numbering import materialize, top_ranks


def customer_360(customers: DataFrame, orders: DataFrame, anomalies: DataFrame, impute: bool = True,
                 anomaly_link: str = "order") -> DataFrame:
    """One profile per current customer.

    Orders and anomalies are aggregated per customer before they meet the
    customer rows.  Order anomalies link to a customer through the order,
    activity anomalies through the customer key; `anomaly_link="business_key"`
    instead matches every anomaly's business key to the customer id as text.
    With `impute`, a NULL spend or average becomes the unweighted mean over
    customers.
    """
    per_customer = orders.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("total_amount").cast("double").alias("total_spent"),
        F.avg(F.col("total_amount").cast("double")).alias("avg_order_value"),
        F.max("order_date").alias("_last_order"),
    )
    customer_orders = orders.select("customer_id", "order_id").distinct()
    order_hits = anomalies.filter(F.col("anomaly_type").isin(*ORDER_RULES)).select(
        "anomaly_id", F.col("business_key").alias("order_id")).join(customer_orders, "order_id")
    activity_hits = anomalies.filter(F.col("anomaly_type") == HIGH_ACTIVITY[0]).select(
        "anomaly_id", F.col("business_key").alias("customer_id"))
    linked = order_hits.select("customer_id", "anomaly_id").unionByName(activity_hits)
    if anomaly_link == "business_key":
        linked = anomalies.select(F.col("business_key").alias("customer_id"), "anomaly_id")
    hits = linked.groupBy("customer_id").agg(F.count_distinct("anomaly_id").alias("anomaly_count"))
    profile = (
        customers.select("customer_id", "name", "city", "signup_date")
        .join(per_customer, "customer_id", "left")
        .join(hits, "customer_id", "left")
        .select(
            "customer_id", "name", "city", "signup_date",
            F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
            "total_spent", "avg_order_value",
            F.coalesce("_last_order", "signup_date").alias("last_order_date"),
            F.coalesce("anomaly_count", F.lit(0)).cast("bigint").alias("anomaly_count"),
        )
    )
    if not impute:
        return profile
    profile = materialize(profile)
    spent_mean = profile.agg(F.avg("total_spent")).scalar()
    avg_mean = profile.agg(F.avg("avg_order_value")).scalar()
    return profile.withColumns({
        "total_spent": F.coalesce("total_spent", spent_mean),
        "avg_order_value": F.coalesce("avg_order_value", avg_mean),
    })


def customer_segmentation(c360: DataFrame, low: float = 5000, high: float = 10000, frequent: int = 10) -> DataFrame:
    """Value and frequency labels per customer."""
    spent = F.col("total_spent")
    value = (F.when(spent > high, "HIGH VALUE")
             .when((spent >= low) & (spent <= high), "MEDIUM VALUE")
             .otherwise("LOW VALUE"))
    freq = F.when(F.col("total_orders") >= frequent, "FREQUENT").otherwise("OCCASIONAL")
    return c360.select("customer_id", "name", "total_orders", "total_spent",
                       value.alias("value_segment"), freq.alias("frequency_segment"))


def sales_insights(product_mart: DataFrame) -> DataFrame:
    """Units, revenue and mean revenue per selling day, per product."""
    return product_mart.groupBy("product_id", "product_name", "category").agg(
        F.sum("total_quantity_sold").cast("bigint").alias("total_quantity"),
        F.sum("total_revenue").cast(SUM_TYPE).alias("total_revenue"),
        F.avg(F.col("total_revenue").cast("double")).alias("avg_revenue_per_day"),
    )


def churn_customers(c360: DataFrame, as_of: dt.date | str = "2025-01-01", days: int = 30) -> DataFrame:
    """CHURNED when more than `days` days passed since the last order."""
    inactive = F.datediff(F.lit(as_of).cast("date"), F.col("last_order_date"))
    return c360.select(
        "customer_id", "name", "last_order_date",
        inactive.cast("int").alias("days_inactive"),
        F.when(inactive > days, "CHURNED").otherwise("ACTIVE").alias("churn_status"),
    )


def popular_products(product_mart: DataFrame, k: int = 5, unsold: str = "exclude") -> DataFrame:
    """Products in the top k competition ranks by units sold.

    Unsold products (NULL units) are excluded; with `unsold="first"` they
    rank ahead of every sold product instead, as a descending sort with
    NULLs first would place them.
    """
    sold = product_mart.groupBy("product_id").agg(F.sum("total_quantity_sold").cast("bigint").alias("total_sold"))
    if unsold != "first":
        return top_ranks(sold, "total_sold", k, "product_rank").select("product_id", "total_sold", "product_rank")
    key = F.coalesce(F.col("total_sold"), F.lit(2**62)).alias("_key")
    ranked = top_ranks(sold.select("*", key), "_key", k, "product_rank")
    return ranked.select("product_id", "total_sold", "product_rank")


def product_recommendations(customers: DataFrame, orders: DataFrame, popular: DataFrame) -> DataFrame:
    """Popular products each current customer has not bought yet.

    The result is one row per customer and unbought pick, so every customer
    meets every pick; the picks are the top k ranks, normally a handful.  Bought pairs are
    removed with an anti join restricted to popular products.
    """
    picks = materialize(popular.select(F.col("product_id").alias("recommended_product")))
    bought = orders.select("customer_id", F.col("product_id").alias("recommended_product")).join(
        picks, "recommended_product", "left_semi")
    pairs = customers.select("customer_id").crossJoin(picks)
    return pairs.join(bought, ["customer_id", "recommended_product"], "left_anti")


def recommendation_backtest(customers: DataFrame, orders: DataFrame, product_mart: DataFrame,
                            cutoff: dt.date | str = "2024-09-30", window: int = 90, k: int = 5) -> DataFrame:
    """How many customers bought a popular product within `window` days of being recommended it at `cutoff`.

    Everyone who had not bought the product by then counts as recommended to,
    so only its buyers are looked at, never all pairs of customer and product.
    """
    day = F.lit(cutoff).cast("date")
    popular = materialize(popular_products(product_mart.filter(F.col("sales_date") <= day), k))
    buyers = orders.filter(F.col("order_date") <= F.date_add(day, window)).join(popular, "product_id", "left_semi").groupBy(
        "product_id", "customer_id").agg(F.min("order_date").alias("_first"))
    buyers = buyers.join(customers, "customer_id", "left_semi").groupBy("product_id").agg(
        F.count(F.when(F.col("_first") <= day, 1)).alias("_before"),
        F.count(F.when(F.col("_first") > day, 1)).alias("_after"))
    reached = customers.agg(F.count(F.lit(1))).scalar() - F.coalesce("_before", F.lit(0))
    hits = F.coalesce("_after", F.lit(0))
    return popular.join(buyers, "product_id", "left").select(
        "product_id", "total_sold", "product_rank", reached.alias("recommended"), hits.alias("bought")).withColumn(
        "hit_rate", F.when(F.col("recommended") > 0, F.col("bought") / F.col("recommended")))
