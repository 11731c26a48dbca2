"""Segment and churn boundaries, popularity ties, sessions and baskets."""

import datetime as dt

from pyspark.sql import functions as F

from cartwheel.operators import analytics, behaviour




def test_segmentation_boundaries(spark):
    rows = [("a", 9, 5000.0), ("b", 10, 10000.0), ("c", 0, None), ("d", 11, 10000.01), ("e", 1, 4999.99)]
    c360 = spark.createDataFrame(rows, "customer_id string, total_orders bigint, total_spent double").withColumn(
        "name", F.lit("n"))
    got = {r["customer_id"]: (r["value_segment"], r["frequency_segment"])
           for r in analytics.customer_segmentation(c360).collect()}
    assert got == {"a": ("MEDIUM VALUE", "OCCASIONAL"), "b": ("MEDIUM VALUE", "FREQUENT"),
                   "c": ("LOW VALUE", "OCCASIONAL"), "d": ("HIGH VALUE", "FREQUENT"),
                   "e": ("LOW VALUE", "OCCASIONAL")}


def test_churn_thirty_days_is_active(spark):
    as_of = dt.date(2025, 1, 1)
    rows = [("a", as_of - dt.timedelta(days=30)), ("b", as_of - dt.timedelta(days=31)), ("c", None)]
    c360 = spark.createDataFrame(rows, "customer_id string, last_order_date date").withColumn("name", F.lit("n"))
    got = {r["customer_id"]: (r["days_inactive"], r["churn_status"])
           for r in analytics.churn_customers(c360, "2025-01-01").collect()}
    assert got == {"a": (30, "ACTIVE"), "b": (31, "CHURNED"), "c": (None, "ACTIVE")}


def test_popular_products_ties_and_unsold(spark):
    rows = [("p1", 50), ("p2", 40), ("p3", 40), ("p4", 30), ("p5", 20), ("p6", 20), ("p7", 10), ("p8", None)]
    pm = spark.createDataFrame(rows, "product_id string, total_quantity_sold bigint")
    got = sorted((r["product_id"], r["product_rank"]) for r in analytics.popular_products(pm, 5).collect())
    assert got == [("p1", 1), ("p2", 2), ("p3", 2), ("p4", 4), ("p5", 5), ("p6", 5)]


def test_recommendations_skip_bought_products(spark):
    customers = spark.createDataFrame([("a",), ("b",)], "customer_id string")
    orders = spark.createDataFrame([("a", "p1"), ("a", "p2"), ("b", "p9")], "customer_id string, product_id string")
    popular = spark.createDataFrame([("p1",), ("p2",)], "product_id string")
    got = sorted(tuple(r) for r in analytics.product_recommendations(customers, orders, popular).collect())
    assert got == [("b", "p1"), ("b", "p2")]


def _brute_sessions(events, gap):
    out = []
    for cust in sorted({c for c, _, _ in events}):
        times = sorted((t, p) for c, t, p in events if c == cust)
        cur = None
        for t, p in times:
            if cur is None or t - cur["end"] > gap:
                cur = {"c": cust, "start": t, "end": t, "n": 0, "p": 0}
                out.append(cur)
            cur["end"], cur["n"], cur["p"] = t, cur["n"] + 1, cur["p"] + (p == "purchase")
    return sorted((s["c"], s["start"], s["end"], s["n"], s["p"]) for s in out)


def test_sessions_match_brute_force_across_midnight(spark):
    base = dt.datetime(2024, 3, 1, 23, 0)
    minutes = [0, 30, 61, 90, 120, 121, 200, 230, 231, 1500, 1530, 1561, 2880]
    events = [("c1", base + dt.timedelta(minutes=m), "purchase" if m % 2 else "view") for m in minutes]
    events += [("c2", base + dt.timedelta(minutes=m), " Purchase ") for m in (0, 0, 31)]
    df = spark.createDataFrame(events, "customer_id string, activity_time timestamp_ntz, activity_type string")
    got = sorted(tuple(r) for r in behaviour.customer_sessions(df, 30).select(
        "customer_id", "session_start", "session_end", "events", "purchases").collect())
    norm = [(c, t, p.strip().lower()) for c, t, p in events]
    assert got == _brute_sessions(norm, dt.timedelta(minutes=30))


def test_frequently_bought_together_counts_orders_once(spark):
    rows = [(o, p) for o in ("1", "2", "3") for p in ("a", "b", "b")] + [("4", "a"), ("4", "c"), ("5", "a")]
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    got = sorted(tuple(r) for r in behaviour.frequently_bought_together(df, 3).collect())
    assert got == [("a", "b", 3)]


def test_rfm_scores_positions(spark):
    rows = [(f"c{i}", f"o{i}", dt.date(2024, 12, 1) - dt.timedelta(days=i), i + 1) for i in range(10)]
    orders = spark.createDataFrame(rows, "customer_id string, order_id string, order_date date, total_amount int")
    customers = orders.select("customer_id")
    got = {r["customer_id"]: (r["r_score"], r["m_score"]) for r in behaviour.rfm_scores(customers, orders).collect()}
    assert got["c0"] == (5, 1) and got["c9"] == (1, 5) and got["c2"] == (4, 2)



def test_affinity_lift_matches_counting_by_hand(spark):
    baskets = {"1": {"a", "b"}, "2": {"a", "b"}, "3": {"a", "b", "c"}, "4": {"a"}, "5": {"c"}, "6": {"b"}}
    rows = [(o, p) for o, ps in baskets.items() for p in ps]
    df = spark.createDataFrame(rows, "order_id string, product_id string")
    got = behaviour.product_affinity_lift(df, 3).collect()
    assert len(got) == 1
    r = got[0]
    n, na, nb, nab = 6, 4, 4, 3
    assert (r["product_a"], r["product_b"], r["orders_together"]) == ("a", "b", nab)
    assert abs(r["support"] - nab / n) < 1e-12 and abs(r["lift"] - nab * n / (na * nb)) < 1e-12
    assert abs(r["confidence_a_to_b"] - nab / na) < 1e-12
