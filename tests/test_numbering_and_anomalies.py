"""Global numbering, top ranks and the anomaly rules."""

import decimal
import math
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from cartwheel.operators import anomalies
from cartwheel.operators.numbering import top_ranks, with_row_number

FACT_DDL = ("order_id string, order_item_id string, customer_id string, product_id string, customer_sk bigint, "
            "product_sk bigint, order_date date, quantity bigint, total_amount decimal(18,0)")


def _fact(spark, rows):
    """rows: (order_id, order_item_id, quantity, total_amount)."""
    full = [(o, i, "c", "p", 1, 1, None, q, None if t is None else decimal.Decimal(t)) for o, i, q, t in rows]
    return spark.createDataFrame(full, FACT_DDL)


def test_row_number_matches_single_partition_row_number(spark):
    rnd = random.Random(5)
    rows = [(rnd.randint(0, 20), f"k{i:04d}") for i in range(500)]
    df = spark.createDataFrame(rows, "v int, k string")
    order = [F.desc("v"), F.asc("k")]
    ours = {r["k"]: r["n"] for r in with_row_number(df, order, "n", partitions=7).collect()}
    plain = {r["k"]: r["n"] for r in df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect()}
    assert ours == plain


def test_top_ranks_keeps_ties_and_skips_nulls(spark):
    df = spark.createDataFrame([("a", 9), ("b", 7), ("c", 7), ("d", 5), ("e", 5), ("f", 1), ("g", None)],
                               "p string, v int")
    got = sorted((r["p"], r["rank"]) for r in top_ranks(df, "v", 4).collect())
    assert got == [("a", 1), ("b", 2), ("c", 2), ("d", 4), ("e", 4)]


def test_empty_fact_gives_no_anomalies(spark):
    empty = _fact(spark, [])
    act = spark.createDataFrame([], "customer_id string, activity_time timestamp_ntz")
    assert anomalies.anomaly_log_rows(empty, act, "2024-01-01 00:00:00").count() == 0


def test_one_row_and_constant_metric_use_flat_factor(spark):
    one = _fact(spark, [("1", "a", 2, "100")])
    t = {r["metric"]: r for r in anomalies.sigma_thresholds(one).collect()}
    assert t["total_amount"]["stddev"] is None and math.isclose(t["total_amount"]["threshold"], 150.0)
    assert math.isclose(t["quantity"]["threshold"], 4.0)
    assert anomalies.high_order_value(one).count() == 0
    const = _fact(spark, [(str(i), "a", 3, "50") for i in range(5)])
    assert math.isclose({r["metric"]: r for r in anomalies.sigma_thresholds(const).collect()}
                        ["total_amount"]["threshold"], 75.0)


def test_strictly_above_threshold_and_null_metrics(spark):
    rows = [(str(i), "a", 1, "10") for i in range(20)] + [("big", "a", None, "1000"), ("nul", "a", None, None)]
    fact = _fact(spark, rows)
    hits = anomalies.high_order_value(fact).collect()
    assert [r["business_key"] for r in hits] == ["big"]
    assert hits[0]["threshold_value"] == decimal.Decimal(round(
        {r["metric"]: r for r in anomalies.sigma_thresholds(fact).collect()}["total_amount"]["threshold"]))
    assert anomalies.high_quantity(fact).count() == 0


def test_top_decile_sizes_and_tie_break(spark):
    for n, expected in ((9, 1), (10, 1), (11, 2)):
        fact = _fact(spark, [(f"{i:02d}", None, 1, "5") for i in range(n)])
        got = anomalies.top_decile_orders(fact).collect()
        assert len(got) == expected
        assert sorted(r["business_key"] for r in got) == [f"{i:02d}" for i in range(expected)]
    fact = _fact(spark, [("1", "b", 1, "9"), ("1", None, 1, "9"), ("2", "a", 1, "8")] +
                 [(str(10 + i), "a", 1, "1") for i in range(7)])
    got = anomalies.top_decile_orders(fact).collect()
    assert [(r["business_key"], r["order_item_id"]) for r in got] == [("1", None)]


def test_customer_activity_rule(spark):
    rows = [(str(c), None) for c in range(10) for _ in range(3)] + [("hot", None)] * 40 + [(None, None)] * 99
    act = spark.createDataFrame(rows, "customer_id string, activity_time timestamp_ntz")
    hits = anomalies.high_customer_activity(act).collect()
    assert [(r["business_key"], r["metric_value"]) for r in hits] == [("hot", decimal.Decimal(40))]


def test_anomaly_ids_are_stable_and_unseen_append_adds_nothing(spark):
    fact = _fact(spark, [(str(i), "a", 1, str(10 + i)) for i in range(30)])
    act = spark.createDataFrame([], "customer_id string, activity_time timestamp_ntz")
    a = anomalies.anomaly_log_rows(fact, act, "2024-01-01 00:00:00")
    b = anomalies.anomaly_log_rows(fact, act, "2024-02-01 00:00:00")
    assert sorted(r["anomaly_id"] for r in a.collect()) == sorted(r["anomaly_id"] for r in b.collect())
    assert anomalies.append_unseen(a, b).count() == 0
    mart = anomalies.anomaly_mart(a)
    assert {r["anomaly_indicator"] for r in mart.collect()} == {1}
