"""Forecasts against what happened afterwards, and on hand-made histories."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import forecasts
from cartwheel.plans.layers import Layers

FACT = "product_sk long, order_date date, quantity long"


def _days(rows):
    return [(sk, dt.date.fromisoformat(day) if day else None, n) for sk, day, n in rows]


def test_demand_of_steady_new_and_bulk_products(spark):
    months = [f"2023-{m:02d}-05" for m in range(1, 13)]
    rows = [(1, d, 10) for d in months] + [(2, "2023-12-20", 4), (3, "2023-02-01", 500), (1, None, 99), (None, "2023-12-01", 7),
                                           (4, "2024-01-01", 5), (1, "2024-02-01", 1000)]
    rows += [(5, d, 10) for d in months] + [(5, "2023-06-06", 400)]
    products = spark.createDataFrame([(i, f"p{i}") for i in range(1, 7)], "product_sk long, product_id string")
    found = forecasts.demand_forecast(spark.createDataFrame(_days(rows), FACT), products, "2024-01-01", 3).collect()
    got = {(r.product_id, r.month.month): (r.units_last_year, r.expected_units) for r in found}
    assert len(found) == 12 and {p for p, _ in got} == {"p1", "p2", "p3", "p5"}
    assert got["p1", 1] == (10, 10.0) and got["p1", 3] == (10, 10.0)
    assert got["p2", 1] == (0, 4.0)
    assert got["p3", 2][0] == 500 and got["p3", 2][1] < 1
    assert 10 <= got["p5", 1][1] <= 11  # one bulk order doesn't raise the level for good


def test_lifetime_value_of_regular_and_lapsed_customers(spark):
    start = dt.date(2021, 1, 1)
    rows = [("often", start + dt.timedelta(days=30 * i), 50.0) for i in range(36)]
    rows += [("lapsed", start + dt.timedelta(days=30 * i), 50.0) for i in range(6)]
    rows += [("once", dt.date(2023, 12, 30), 80.0), ("late", dt.date(2024, 3, 1), 9.0), ("gone", dt.date(2023, 1, 1), 9.0), ("often", None, 9.0)]
    orders = spark.createDataFrame(rows, "customer_id string, order_date date, total_amount double")
    customers = spark.createDataFrame([(c,) for c in ("often", "lapsed", "once", "late", "never")], "customer_id string")
    found = {r.customer_id: r for r in forecasts.customer_lifetime_value(customers, orders).collect()}
    assert set(found) == {"often", "lapsed", "once"}
    assert (found["often"].frequency, found["often"].avg_order_value, found["once"].recency_days) == (36, 50.0, 1)
    assert found["often"].expected_spend > found["once"].expected_spend >= 0 and found["lapsed"].expected_spend == 0


def test_forecasts_of_empty_tables(spark):
    none = spark.createDataFrame([], "customer_id string, order_date date, total_amount double")
    assert forecasts.customer_lifetime_value(none, none).count() == 0
    products = spark.createDataFrame([], "product_sk long, product_id string")
    assert forecasts.demand_forecast(spark.createDataFrame([], FACT), products).count() == 0


@pytest.fixture(scope="module")
def layers(spark, data_dir):
    return Layers(spark, os.path.join(data_dir, "sf0.01"))


@pytest.mark.parametrize("first", ["2024-10-01", "2023-07-01"])
def test_demand_beats_last_year(layers, first):
    fact = layers.shared_fact
    found = forecasts.demand_forecast(fact, layers.products, first)
    sold = fact.drop("product_id").join(layers.products.select("product_sk", "product_id"), "product_sk").groupBy(
        "product_id", F.trunc("order_date", "month").alias("month")).agg(F.sum("quantity").alias("sold"))
    both = found.join(sold, ["product_id", "month"], "left").fillna({"sold": 0})
    error, naive, expected, actual = both.agg(
        F.sum(F.abs(F.col("expected_units") - F.col("sold"))), F.sum(F.abs(F.col("units_last_year") - F.col("sold"))),
        F.sum("expected_units"), F.sum("sold")).first()
    assert error <= 0.8 * naive and 0.5 * actual <= expected <= 1.5 * actual


@pytest.mark.parametrize("cutoff", ["2023-12-31", "2023-06-30"])
def test_lifetime_value_finds_the_best_customers(layers, cutoff):
    orders = layers.validated["orders"]
    found = forecasts.customer_lifetime_value(layers.customer_mart, orders, cutoff)
    end = dt.date.fromisoformat(cutoff)
    spent = orders.filter((F.col("order_date") > F.lit(end)) & (F.col("order_date") <= F.lit(end + dt.timedelta(days=365)))).groupBy(
        "customer_id").agg(F.sum("total_amount").cast("double").alias("spent"))
    rows = sorted(found.join(spent, "customer_id", "left").fillna({"spent": 0.0}).collect(), key=lambda r: (-r.expected_spend, r.customer_id))
    total = sum(r.spent for r in rows)
    assert len(rows) >= 500 and all(r.expected_spend >= 0 for r in rows)
    assert sum(abs(r.spent - r.expected_spend) for r in rows) <= 0.9 * total
    assert sum(r.spent for r in rows[:-(-len(rows) // 5)]) >= total / 2
