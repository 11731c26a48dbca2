"""Datasets behind the dashboard: headline figures, trends and rankings.

Revenue figures here count each order once (order grain), unlike the marts,
which repeat an order's total on each of its lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import ENTITIES, LOAD_TS, SOURCE_FILE
from .dedup import newest_per_key
from .facts import AMOUNT_TYPE
from .marts import SUM_TYPE
from .validation import passing


def order_grain(orders: DataFrame) -> DataFrame:
    """One row per validated order with its total rounded as in the fact.

    Every validated order has at least one fact row and all rows of an order
    share its customer, date and total, so this equals the fact reduced to
    distinct orders without shuffling the fact.
    """
    return orders.select("order_id", "customer_id", "order_date",
                         F.col("total_amount").cast(AMOUNT_TYPE).alias("total_amount"))


def dashboard_kpis(grain: DataFrame, customers: DataFrame) -> DataFrame:
    """Total revenue, orders, customers and average order value, one row."""
    revenue = F.sum("total_amount").cast(SUM_TYPE)
    orders = F.count("order_id")
    return grain.agg(
        revenue.alias("total_revenue"),
        orders.alias("total_orders"),
        customers.agg(F.count(F.lit(1))).scalar().alias("total_customers"),
        F.when(orders > 0, revenue.cast("double") / orders).alias("avg_order_value"),
    )


def revenue_trend_monthly(grain: DataFrame) -> DataFrame:
    return grain.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.sum("total_amount").cast(SUM_TYPE).alias("revenue"),
        F.count("order_id").alias("orders"),
    )


def segment_distribution(segments: DataFrame) -> DataFrame:
    total = segments.agg(F.count(F.lit(1))).scalar()
    return segments.groupBy("value_segment").agg(F.count(F.lit(1)).alias("customers")).withColumn(
        "share", F.col("customers") / total)


def top_products_by_revenue(insights: DataFrame, n: int = 10) -> DataFrame:
    """The first n products by revenue (NULL last), ties broken by product id."""
    order = [F.desc_nulls_last("total_revenue"), F.asc("product_id")]
    top = insights.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "product_id", "product_name", "category", "total_revenue",
    )


def city_monthly_revenue(grain: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue, orders and buying customers per current city and month."""
    cities = customers.select("customer_id", "city")
    return grain.join(cities, "customer_id").groupBy(
        "city", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("total_amount").cast(SUM_TYPE).alias("revenue"),
        F.count("order_id").alias("orders"),
        F.count_distinct("customer_id").alias("customers"),
    )


def category_revenue_share(allocated: DataFrame, products: DataFrame) -> DataFrame:
    """Yearly allocated revenue per category and its share of the year.

    `allocated` holds fact lines with `product_sk`, `order_date` and
    `allocated_amount`.  Lines without a product or an order date drop out.
    """
    lines = allocated.filter(F.col("product_sk").isNotNull() & F.col("order_date").isNotNull())
    per_cat = lines.groupBy(F.year("order_date").alias("year"), "product_sk").agg(
        F.sum("allocated_amount").alias("_rev"))
    by_cat = per_cat.join(products.select("product_sk", "category"), "product_sk").groupBy(
        "year", "category").agg(F.sum("_rev").alias("revenue"))
    year_total = F.sum("revenue").over(Window.partitionBy("year"))
    return by_cat.withColumn("share", F.col("revenue") / year_total)


def revenue_restatement(raw_orders: DataFrame) -> DataFrame:
    """Revenue and orders per order month as each monthly close knew them.

    A close knows the newest row of each order that landed before the month's
    end, if it passes the rules.  An order's newest row per landing month holds
    until its next one, so it adds to its order month in one close and leaves
    in a later one; running sums over these changes give every close without
    repeating the orders.
    """
    landed = F.trunc(LOAD_TS, "month")
    rows = raw_orders.filter(F.col("order_id").isNotNull()).withColumn("_month", landed)
    newest = newest_per_key(rows, ["order_id", "_month"], [LOAD_TS, SOURCE_FILE, *ENTITIES["orders"].columns[1:]])
    until = F.lead("_month").over(Window.partitionBy("order_id").orderBy("_month"))
    known = passing(newest.withColumn("_until", until), "orders")
    changes = known.select(
        F.trunc("order_date", "month").alias("order_month"),
        F.explode(F.array(F.struct(F.col("_month").alias("close_month"), F.lit(1).alias("sign")),
                          F.struct(F.col("_until").alias("close_month"), F.lit(-1).alias("sign")))).alias("_c"),
        "total_amount").filter(F.col("_c.close_month").isNotNull())
    sums = changes.groupBy("order_month", F.col("_c.close_month").alias("close_month")).agg(
        F.sum("_c.sign").alias("orders"),
        F.sum(F.col("total_amount") * F.col("_c.sign")).cast("decimal(38,2)").alias("revenue"))
    # Each order month has a row in every close from its first change on.
    last = raw_orders.agg(F.max(landed)).scalar()
    closes = sums.groupBy("order_month").agg(F.min("close_month").alias("_first")).select(
        "order_month", F.explode(F.sequence("_first", last, F.expr("interval 1 month"))).alias("close_month"),
        F.lit(0).cast("bigint").alias("orders"), F.lit(0).cast("decimal(38,2)").alias("revenue"))
    by_close = sums.unionByName(closes).groupBy("order_month", "close_month").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
    so_far = Window.partitionBy("order_month").orderBy("close_month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_close.select(
        "close_month", "order_month", F.sum("orders").over(so_far).alias("orders"),
        F.sum("revenue").over(so_far).cast("decimal(38,2)").alias("revenue")).filter("orders > 0")
