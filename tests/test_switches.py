"""Optional switches: landed key spelling, NULL-safe change detection, scales, links, views."""

import decimal

from pyspark.sql import functions as F

from cartwheel.operators import analytics, dimensions, facts
from cartwheel.operators.raw_load import load_raw
from cartwheel.plans.layers import Layers
from cartwheel.plans.views import publish_views

from .helpers import bag, feed, raw, ts


def test_keys_keep_landed_spelling_when_asked(spark):
    rows = [("12.0", "n", "c", None, "c/1.csv", ts())]
    assert load_raw(feed(spark, "customers", rows), "customers", normalize_keys=False).first()["customer_id"] == "12.0"
    assert load_raw(feed(spark, "customers", rows), "customers").first()["customer_id"] == "12"


def test_null_safe_history_opens_on_null_changes(spark):
    rows = [("1", "Ann", "A", None, "c/1.csv", ts(0)), ("1", "Ann", None, None, "c/2.csv", ts(1)),
            ("1", "Ann", None, None, "c/3.csv", ts(2)), ("1", "Ann", "A", None, "c/4.csv", ts(3))]
    h = dimensions.customer_history(raw(spark, "customers", rows), null_safe=True)
    assert bag(h, "city", "effective_start") == [("A", ts(0)), ("A", ts(3)), (None, ts(1))]
    assert dimensions.customer_history(raw(spark, "customers", rows)).count() == 1


def test_fact_keeps_cents_with_a_scale(spark):
    orders = spark.createDataFrame([("1", "c", None, decimal.Decimal("10.55"))],
                                   "order_id string, customer_id string, order_date date, total_amount decimal(10,2)")
    items = spark.createDataFrame([], "order_item_id string, order_id string, product_id string, quantity bigint")
    cust = spark.createDataFrame([], "customer_id string, customer_sk bigint, is_current boolean")
    prods = spark.createDataFrame([], "product_id string, product_sk bigint")
    assert facts.fact_lines(orders, items, cust, prods).first()["total_amount"] == decimal.Decimal("11")
    assert facts.fact_lines(orders, items, cust, prods, 2).first()["total_amount"] == decimal.Decimal("10.55")


def test_unsold_products_can_rank_first(spark):
    pm = spark.createDataFrame([("p1", 5), ("p2", None), ("p3", 1)], "product_id string, total_quantity_sold bigint")
    got = sorted((r["product_id"], r["product_rank"]) for r in analytics.popular_products(pm, 2, "first").collect())
    assert got == [("p1", 2), ("p2", 1)]


def test_published_views_answer_sql(spark, data_dir):
    names = publish_views(spark, Layers(spark, f"{data_dir}/sf0.001"))
    assert "customer_360" in names
    n = spark.sql("SELECT count(*) AS n FROM customer_360").first()["n"]
    assert n == spark.sql("SELECT count(*) AS n FROM customer_mart").first()["n"]
    assert spark.table("churn_customers").filter(F.col("churn_status").isNull()).count() == 0
