"""How price changes moved sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_change_impact(history: DataFrame, orders: DataFrame, items: DataFrame, window: int = 28) -> DataFrame:
    """Units sold in the `window` days before each price change and in those that begin with its day.

    `history` holds price periods; all but a product's first are changes.
    `elasticity` is the relative change in units over that in price, null if
    nothing sold before.  `comparable` is true if orders cover both spans and no
    other price of the product begins in them.  Orders without a date don't count.

    Sales are summed by product and day before they meet the changes, each of which looks up its
    own days, so a product that is sold very often costs no more than others.
    """
    by_time = Window.partitionBy("product_id").orderBy("valid_from")
    day = F.to_date("valid_from")
    changes = history.select(
        "product_id", F.col("valid_from").alias("changed_at"), day.alias("_day"), F.lag("price").over(by_time).alias("old_price"),
        F.col("price").alias("new_price"), F.lag(day).over(by_time).alias("_before"), F.lead(day).over(by_time).alias("_next"),
    ).filter("old_price is not null")
    sold = items.join(orders.filter("order_date is not null").select("order_id", "order_date"), "order_id").groupBy(
        "product_id", "order_date").agg(F.sum("quantity").alias("_units"))
    days = changes.select("product_id", "changed_at", "_day", F.explode(F.sequence(F.lit(-window), F.lit(window - 1))).alias("_offset"))
    units = days.withColumn("order_date", F.date_add("_day", F.col("_offset"))).join(sold, ["product_id", "order_date"]).groupBy(
        "product_id", "changed_at").agg(F.sum(F.when(F.col("_offset") < 0, F.col("_units"))).alias("_sold_before"),
                                        F.sum(F.when(F.col("_offset") >= 0, F.col("_units"))).alias("_sold_after"))
    known = orders.agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))

    start, end = F.date_sub("_day", window), F.date_add("_day", window - 1)
    alone = (F.col("_before") < start) & (F.col("_next").isNull() | (F.col("_next") > end))
    before, after = (F.coalesce(c, F.lit(0)) for c in ("_sold_before", "_sold_after"))
    price = F.col("new_price").cast("double") / F.col("old_price").cast("double")
    return changes.join(units, ["product_id", "changed_at"], "left").crossJoin(F.broadcast(known)).select(
        "product_id", "changed_at", "old_price", "new_price", before.alias("units_before"), after.alias("units_after"),
        F.when(before > 0, (after / before - 1) / (price - 1)).alias("elasticity"),
        F.coalesce(alone & (F.col("_first") <= start) & (F.col("_last") >= end), F.lit(False)).alias("comparable"))
