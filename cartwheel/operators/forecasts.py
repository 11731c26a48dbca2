"""Forecasts for planning: units sold per product and month, and spend per customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Months of history that a product's level may be taken from, and past months that the choice is tried on.
WINDOWS = (6, 12, 24, 36)
TRIALS = 6


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day)


def _middle(values: Column) -> Column:
    """The median of an array, the lower one of two; null if it is empty."""
    return F.get(F.sort_array(values), F.floor((F.size(values) - 1) / 2).cast("int"))


def demand_forecast(fact: DataFrame, products: DataFrame, first_month="2024-10-01", months: int = 3) -> DataFrame:
    """Expected units of every product sold before `first_month`, for it and the months after it.

    The forecast is the product's level: the mean of its last months, in which
    a month far above the median (by three median deviations) counts as that limit, so that single bulk
    orders don't last.  How many months go into the level is chosen for each
    product by how well the choice would have forecast its last `TRIALS` months.
    `units_last_year` is what the same month sold one year earlier.  Rows
    without an order date or with an unknown product are left out.
    """
    start = dt.date.fromisoformat(str(first_month))
    age = (F.lit(start.year * 12 + start.month) - _month_number(F.col("order_date"))).alias("age")
    past = fact.filter((F.col("order_date") < F.lit(start)) & F.col("product_sk").isNotNull())
    monthly = past.groupBy("product_sk", age).agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
    known = monthly.groupBy("product_sk").agg(
        F.map_from_entries(F.collect_list(F.struct("age", "units"))).alias("_by_age"), F.max("age").alias("_months"))
    series = known.select("product_sk", F.transform(
        F.sequence(F.lit(1), F.greatest("_months", F.lit(12))), lambda a: F.coalesce(F.col("_by_age")[a], F.lit(0))).alias("units"),
        "_months")  # newest month first

    tried = series.select("*", F.explode(F.array(*[F.lit(w) for w in WINDOWS])).alias("_window")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(TRIALS))).alias("_ago"))
    tried = tried.withColumn("_part", F.slice("units", F.col("_ago") + 1, F.greatest(
        F.least("_window", F.col("_months") - F.col("_ago")), F.lit(0))))
    tried = tried.withColumn("_median", _middle(F.col("_part")))
    tried = tried.withColumn("_limit", F.col("_median") + 3 * F.greatest(
        _middle(F.transform("_part", lambda x: F.abs(x - F.col("_median")))), F.lit(1)))
    total = F.aggregate("_part", F.lit(0).cast("double"), lambda sum_, x: sum_ + F.least(x, F.col("_limit")))
    tried = tried.withColumn("_level", F.when(F.size("_part") > 0, total / F.size("_part")).otherwise(0.0))
    missed = F.when(F.col("_ago") > 0, F.abs(F.col("_level") - F.col("units")[F.greatest(F.col("_ago") - 1, F.lit(0))]))
    windows = tried.groupBy("product_sk", "_window").agg(
        F.sum(missed).alias("_missed"), F.max(F.when(F.col("_ago") == 0, F.col("_level"))).alias("_level"))
    level = windows.groupBy("product_sk").agg(
        F.min(F.struct("_missed", -F.col("_window"), "_level")).alias("_best")).select("product_sk", "_best._level")

    ahead = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("_ahead")
    last_year = F.get("units", F.lit(11) - F.col("_ahead"))
    rows = series.join(level, "product_sk").join(products.select("product_sk", "product_id"), "product_sk")
    return rows.select("product_id", "units", "_level", ahead).select(
        "product_id", F.add_months(F.lit(start), F.col("_ahead")).alias("month"),
        last_year.cast("bigint").alias("units_last_year"), F.col("_level").alias("expected_units"))


def _buying(orders: DataFrame, as_of: dt.date, horizon: int) -> DataFrame:
    """What is known of each customer's orders at the end of `as_of`.

    `_rate` is the number of orders expected in `horizon` days if nothing
    changes, damped for customers who came lately.  `_often` and `_lapse` class customers by
    number of orders, and by days since the last one as a share of their usual gap.
    """
    day, amount = F.lit(as_of), F.col("total_amount").cast("double")
    known = orders.filter(F.col("customer_id").isNotNull() & (F.col("order_date") <= day)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("frequency"), F.datediff(day, F.max("order_date")).alias("recency_days"),
        F.avg(amount).alias("avg_order_value"), F.var_pop(amount).alias("_variance"),
        F.datediff(day, F.min("order_date")).alias("_tenure"))
    per_day = F.col("frequency") / (F.col("_tenure") + horizon)
    gaps = F.col("recency_days") * per_day
    lapse = sum((gaps >= limit).cast("int") for limit in (0.25, 0.5, 1, 2))
    return known.withColumns({"_rate": per_day * horizon, "_often": F.least(F.floor(F.log2("frequency")), F.lit(3)), "_lapse": lapse})


def customer_lifetime_value(customers: DataFrame, orders: DataFrame, cutoff="2023-12-31", horizon: int = 365) -> DataFrame:
    """Expected spend in the `horizon` days after `cutoff` of every current customer who ordered until then.

    It is the expected number of orders times the expected value of one.  The
    number is the customer's rate so far, corrected by how such rates came
    true in the `horizon` days before `cutoff` for customers of equal frequency and lapse.  The value
    lies between the customer's own mean and that of all orders: the
    more orders vary within customers rather than between them, and the fewer a customer has, the nearer to the
    latter.  Orders without a date are left out.
    """
    end = dt.date.fromisoformat(str(cutoff))
    start = end - dt.timedelta(days=horizon)
    current = customers.select("customer_id").distinct()
    known = orders.filter(F.col("order_date") <= F.lit(end)).join(current, "customer_id", "left_semi")

    later = known.filter(F.col("order_date") > F.lit(start)).groupBy("customer_id").agg(F.count(F.lit(1)).alias("_came"))
    classes = ["_often", "_lapse"]
    kept = _buying(known, start, horizon).join(later, "customer_id", "left").groupBy(*classes).agg(
        (F.coalesce(F.sum("_came"), F.lit(0)) / F.sum("_rate")).alias("_kept"))

    now = _buying(known, end, horizon)
    n, mean = F.col("frequency"), F.col("avg_order_value")
    sums = now.agg(F.count(F.lit(1)).alias("_customers"), F.sum(n).alias("_n"), F.sum(n * n).alias("_nn"), F.sum(n * mean).alias("_total"),
                   F.sum(n * mean * mean).alias("_squares"), F.sum(n * F.col("_variance")).alias("_inner"))
    overall = F.col("_total") / F.col("_n")
    within = F.col("_inner") / F.greatest(F.col("_n") - F.col("_customers"), F.lit(1))
    spread = F.col("_squares") - F.col("_n") * overall * overall - (F.col("_customers") - 1) * within
    between = F.greatest(F.try_divide(spread, F.col("_n") - F.col("_nn") / F.col("_n")), F.lit(0.0))
    value = sums.select(overall.alias("_overall"), within.alias("_within"), F.coalesce(between, F.lit(0.0)).alias("_between"))

    # Both tables are small whatever the data: at most 20 classes, and one row.
    rows = now.join(F.broadcast(kept), classes, "left").crossJoin(F.broadcast(value))
    own = F.coalesce(F.try_divide(n * F.col("_between"), n * F.col("_between") + F.col("_within")), F.lit(1.0))
    each = own * mean + (1 - own) * F.col("_overall")
    return rows.select("customer_id", n.cast("bigint").alias("frequency"), F.col("recency_days").cast("int"), "avg_order_value",
                       (F.col("_rate") * F.coalesce("_kept", F.lit(1.0)) * each).alias("expected_spend"))
