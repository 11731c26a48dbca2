"""Customer behaviour: cohorts, RFM, sessions, activity, baskets, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .marts import SUM_TYPE
from .numbering import materialize, with_row_number


def _months(d):
    return F.year(d) * 12 + F.month(d)


def customer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Share of each signup-month cohort ordering in each later month."""
    members = customers.filter(F.col("signup_date").isNotNull()).select(
        "customer_id", F.trunc("signup_date", "month").alias("cohort_month"))
    sizes = members.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    active_months = orders.filter(F.col("order_date").isNotNull()).select(
        "customer_id", F.trunc("order_date", "month").alias("_m")).distinct()
    active = members.join(active_months, "customer_id").withColumn(
        "month_offset", (_months("_m") - _months("cohort_month")).cast("int")).filter("month_offset >= 0")
    counts = active.groupBy("cohort_month", "month_offset").agg(
        F.count_distinct("customer_id").alias("active_customers"))
    return counts.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"))


def rfm_scores(customers: DataFrame, orders: DataFrame, as_of: str = "2025-01-01") -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 per buying customer.

    Position i of N in each ordering scores 5 - floor((i - 1) * 5 / N); the
    positions come from a distributed global row number.
    """
    per_order = orders.groupBy("customer_id", "order_id").agg(
        F.max("order_date").alias("_d"), F.max("total_amount").alias("_t"))
    per_customer = per_order.groupBy("customer_id").agg(
        F.datediff(F.lit(as_of).cast("date"), F.max("_d")).cast("int").alias("recency_days"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("_t").cast(SUM_TYPE).alias("monetary"),
    ).join(customers.select("customer_id"), "customer_id", "left_semi")
    scored = materialize(per_customer)
    n = scored.agg(F.count(F.lit(1))).first()[0]
    for name, order in (
        ("r_score", [F.asc_nulls_last("recency_days"), F.asc("customer_id")]),
        ("f_score", [F.desc("frequency"), F.asc("customer_id")]),
        ("m_score", [F.desc("monetary"), F.asc("customer_id")]),
    ):
        scored = with_row_number(scored, order, "_i").withColumn(
            name, (F.lit(5) - F.floor((F.col("_i") - 1) * 5 / n)).cast("int")).drop("_i")
    return scored.select("customer_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def signup_to_first_order(customers: DataFrame, orders: DataFrame) -> DataFrame:
    first = orders.filter(F.col("order_date").isNotNull()).groupBy("customer_id").agg(
        F.min("order_date").alias("first_order_date"))
    return customers.select("customer_id", "signup_date").join(first, "customer_id").select(
        "customer_id", "signup_date", "first_order_date",
        F.datediff("first_order_date", "signup_date").cast("int").alias("days_to_first_order"))


def browsers_without_orders(customers: DataFrame, activity: DataFrame, orders: DataFrame) -> DataFrame:
    """Current customers with validated activity but no validated order.

    Activity is aggregated per customer first, so a very active customer is
    reduced map-side before any join.
    """
    per_customer = activity.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("events"), F.max("activity_time").alias("last_activity_time"))
    buyers = orders.filter(F.col("customer_id").isNotNull()).select("customer_id")
    return (per_customer.join(customers.select("customer_id"), "customer_id", "left_semi")
            .join(buyers, "customer_id", "left_anti"))


def normalized_type(c="activity_type"):
    return F.lower(F.trim(F.col(c)))


def daily_activity_counts(activity: DataFrame) -> DataFrame:
    return activity.groupBy(
        "customer_id", F.to_date("activity_time").alias("day"), normalized_type().alias("activity_type")
    ).agg(F.count(F.lit(1)).alias("events"))


def customer_sessions(activity: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each customer's events, split by gaps longer than `gap_minutes`.

    Events are ordered within (customer, day), so a very active customer is
    spread over many window partitions.  The previous event of a day's first
    event, and the session a day starts in, come from a per-(customer, day)
    summary, which has at most one row per day.  A session is then the group
    of events sharing the latest session start at or before them.
    """
    gap = F.expr(f"INTERVAL {int(gap_minutes)} MINUTES")
    ev = activity.filter(F.col("customer_id").isNotNull() & F.col("activity_time").isNotNull()).select(
        "customer_id", "activity_time", F.to_date("activity_time").alias("_day"),
        (normalized_type() == "purchase").alias("_purchase"))
    days = ev.groupBy("customer_id", "_day").agg(F.max("activity_time").alias("_last"))
    by_day = Window.partitionBy("customer_id").orderBy("_day")
    days = days.withColumn("_prev_last", F.lag("_last").over(by_day))
    in_day = Window.partitionBy("customer_id", "_day").orderBy("activity_time")
    ev = ev.join(days.select("customer_id", "_day", "_prev_last"), ["customer_id", "_day"])
    prev = F.coalesce(F.lag("activity_time").over(in_day), F.col("_prev_last"))
    ev = ev.withColumn("_opens", prev.isNull() | (F.col("activity_time") > prev + gap))
    ev = ev.withColumn("_open_time", F.when(F.col("_opens"), F.col("activity_time")))
    ev = ev.withColumn("_start_in_day", F.last("_open_time", ignorenulls=True).over(
        in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    day_opens = ev.groupBy("customer_id", "_day").agg(F.max("_open_time").alias("_day_open"))
    carry = day_opens.withColumn("_carry", F.last("_day_open", ignorenulls=True).over(
        by_day.rowsBetween(Window.unboundedPreceding, -1))).select("customer_id", "_day", "_carry")
    ev = ev.join(carry, ["customer_id", "_day"]).withColumn(
        "session_start", F.coalesce("_start_in_day", "_carry"))
    return ev.groupBy("customer_id", "session_start").agg(
        F.max("activity_time").alias("session_end"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("_purchase"), 1)).alias("purchases"),
    )


def frequently_bought_together(orders: DataFrame, min_support: int = 3, part_size: int = 500) -> DataFrame:
    """Unordered product pairs bought in at least `min_support` common orders.

    Only products that are themselves in `min_support` orders can be in such
    a pair, so baskets are pruned to those products before pairing; pairs
    are counted with a map-side combined aggregate.  An order's products fall
    into parts of about `part_size`, and each two parts meet under a key of
    their own, so the pairs of a very large order are spread over tasks.
    """
    baskets = orders.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).filter(
        F.col("_n") >= min_support).select("product_id")
    kept = baskets.join(frequent, "product_id", "left_semi")
    parts = kept.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / part_size).cast("int").alias("_parts"))
    placed = kept.join(parts, "order_id").select(
        "order_id", "product_id", F.pmod(F.xxhash64("product_id"), "_parts").cast("int").alias("_own"),
        F.sequence(F.lit(0), F.col("_parts") - 1).alias("_all"))
    a = placed.select("order_id", F.col("product_id").alias("product_a"), F.col("_own").alias("_i"),
                      F.explode("_all").alias("_j"))
    b = placed.select("order_id", F.col("product_id").alias("product_b"), F.explode("_all").alias("_i"),
                      F.col("_own").alias("_j"))
    pairs = a.join(b, ["order_id", "_i", "_j"]).filter(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together")).filter(
        F.col("orders_together") >= min_support)


def distinct_estimate(df: DataFrame, groups: list, col: str, log_size: int = 14) -> DataFrame:
    """Estimated number of distinct `col` values per group, from a sketch of 2^`log_size` registers.

    The sketches travel through the shuffle instead of the values.  Their
    relative error is about 1 %, and none in groups of up to a few hundred values.
    """
    return df.groupBy(*groups).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(col, log_size)).cast("double").alias("_estimate"))


def approx_daily_active_customers(activity: DataFrame) -> DataFrame:
    """Estimated distinct active customers per day."""
    days = activity.filter(F.col("customer_id").isNotNull()).select(
        F.to_date("activity_time").alias("day"), "customer_id")
    return distinct_estimate(days, ["day"], "customer_id").withColumnRenamed("_estimate", "active_customers")


def approx_order_value_quantiles(orders: DataFrame, accuracy: int = 100_000) -> DataFrame:
    q = F.percentile_approx(F.col("total_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return orders.filter(F.col("order_date").isNotNull()).groupBy(
        F.trunc("order_date", "month").alias("month")).agg(q.alias("_q")).select(
        "month", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_distinct_buyers_per_product(orders: DataFrame) -> DataFrame:
    """Estimated distinct buying customers per product."""
    return distinct_estimate(orders.select("product_id", "customer_id"), ["product_id"],
                             "customer_id").withColumnRenamed("_estimate", "buyers")


def product_affinity_lift(orders: DataFrame, min_support: int = 3) -> DataFrame:
    """Support, confidence and lift of frequently co-bought product pairs.

    With N distinct orders, n_a orders containing a and n_ab containing both:
    support = n_ab / N, confidence a->b = n_ab / n_a, lift = n_ab * N / (n_a * n_b).
    Lift above 1 means the pair is bought together more often than chance.
    """
    pairs = frequently_bought_together(orders, min_support)
    baskets = orders.filter(F.col("product_id").isNotNull()).select("order_id", "product_id").distinct()
    per_product = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    n = orders.agg(F.count_distinct("order_id")).scalar()
    a = per_product.select(F.col("product_id").alias("product_a"), F.col("_n").alias("_na"))
    b = per_product.select(F.col("product_id").alias("product_b"), F.col("_n").alias("_nb"))
    joined = pairs.join(a, "product_a").join(b, "product_b")
    together = F.col("orders_together")
    return joined.select(
        "product_a", "product_b", "orders_together",
        (together / n).alias("support"),
        (together / F.col("_na")).alias("confidence_a_to_b"),
        (together / F.col("_nb")).alias("confidence_b_to_a"),
        (together * n / (F.col("_na") * F.col("_nb"))).alias("lift"),
    )


def purchase_journeys(orders: DataFrame, activity: DataFrame) -> DataFrame:
    """Per customer and purchase day: its orders, and the site events since the previous purchase day.

    Orders and events are first added up per customer and day, so the windows
    over a customer hold one row a day.  An event belongs to the first purchase
    day on or after it; events after the last purchase belong to none.
    """
    bought = orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()).groupBy(
        "customer_id", F.col("order_date").alias("_day")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(38,2)").alias("spend"))
    seen = activity.filter(F.col("customer_id").isNotNull() & F.col("activity_time").isNotNull()).groupBy(
        "customer_id", F.to_date("activity_time").alias("_day")).agg(
        F.count(F.lit(1)).alias("events"), F.count(F.when(normalized_type() == "view", 1)).alias("views"),
        F.max("activity_time").alias("last_event_time"))
    backwards = Window.partitionBy("customer_id").orderBy(F.desc("_day"))
    days = bought.join(seen, ["customer_id", "_day"], "full").withColumn("purchase_day", F.last(
        F.when(F.col("orders").isNotNull(), F.col("_day")), ignorenulls=True).over(
        backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    journeys = days.filter(F.col("purchase_day").isNotNull()).groupBy("customer_id", "purchase_day").agg(
        F.max("orders").alias("orders"), F.max("spend").alias("spend"),
        F.coalesce(F.sum("events"), F.lit(0)).alias("events"), F.coalesce(F.sum("views"), F.lit(0)).alias("views"),
        F.max("last_event_time").alias("last_event_time"))
    previous = F.lag("purchase_day").over(Window.partitionBy("customer_id").orderBy("purchase_day"))
    return journeys.select("customer_id", "purchase_day", "orders", "spend",
                           F.datediff("purchase_day", previous).alias("days_since_previous"),
                           "events", "views", "last_event_time")
