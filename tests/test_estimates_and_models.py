"""Approximate datasets against exact brute-force answers; models against held-out outcomes."""

import math
import os

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F
from cartwheel.plans import jobs
from cartwheel.plans.layers import Layers


def _feeds(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_daily_active_customers_within_five_percent(spark, data_dir):
    feeds = _feeds(data_dir)
    approx = {r["day"]: r["active_customers"] for r in jobs.approx_daily_active_customers(spark, feeds).collect()}
    act = Layers(spark, feeds).validated["user_activity"].filter(F.col("customer_id").isNotNull())
    exact = {r["day"]: r["n"] for r in act.groupBy(F.to_date("activity_time").alias("day")).agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_order_value_quantiles_within_five_percent(spark, data_dir):
    feeds = _feeds(data_dir)
    got = {r["month"]: r for r in jobs.approx_order_value_quantiles(spark, feeds).collect()}
    orders = Layers(spark, feeds).validated["orders"].filter(F.col("order_date").isNotNull())
    by_month = {}
    for r in orders.select(F.trunc("order_date", "month").alias("m"), "total_amount").collect():
        by_month.setdefault(r["m"], []).append(float(r["total_amount"]))
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = values[max(0, math.ceil(q * n) - 1)]
            assert abs(got[month][col] - exact) <= 0.05 * abs(exact) + 1e-9, (month, col, got[month][col], exact)


def test_distinct_buyers_within_five_percent(spark, data_dir):
    feeds = _feeds(data_dir)
    approx = {r["product_id"]: r["buyers"] for r in jobs.approx_distinct_buyers_per_product(spark, feeds).collect()}
    om = Layers(spark, feeds).order_mart
    exact = {r["product_id"]: r["n"] for r in om.groupBy("product_id").agg(
        F.count_distinct("customer_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[p] - exact[p]) <= 0.05 * exact[p] for p in exact)


def test_churn_propensity_ranks_held_out_outcomes(spark, data_dir):
    feeds = _feeds(data_dir)
    scores = jobs.churn_propensity(spark, feeds)
    om = Layers(spark, feeds).order_mart
    cutoff = F.lit("2024-09-30").cast("date")
    later = om.filter((F.col("order_date") > cutoff) & (F.col("order_date") <= F.date_add(cutoff, 90))).select(
        "customer_id").distinct().withColumn("_back", F.lit(1))
    labelled = scores.join(later, "customer_id", "left").select(
        "churn_probability", F.when(F.col("_back").isNull(), 1.0).otherwise(0.0).alias("label"))
    assert scores.filter((F.col("churn_probability") < 0) | (F.col("churn_probability") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="churn_probability", labelCol="label").evaluate(labelled)
    assert auc >= 0.65, auc


def test_value_clusters_cover_every_buyer_once(spark, data_dir):
    feeds = _feeds(data_dir)
    clusters = jobs.customer_value_clusters(spark, feeds)
    rows = clusters.collect()
    buyers = Layers(spark, feeds).order_mart.select("customer_id").distinct().count()
    assert len(rows) == len({r["customer_id"] for r in rows}) == buyers
    assert len({r["cluster"] for r in rows}) == 4


def test_collaborative_recommendations_skip_bought_products(spark, data_dir):
    feeds = _feeds(data_dir)
    recs = jobs.collaborative_recommendations(spark, feeds, 5)
    om = Layers(spark, feeds).order_mart.select("customer_id", F.col("product_id").alias("recommended_product"))
    assert recs.join(om, ["customer_id", "recommended_product"]).count() == 0
    assert recs.groupBy("customer_id").count().agg(F.max("count")).first()[0] <= 5
    assert recs.select("customer_id", "recommended_product").distinct().count() == recs.count()
