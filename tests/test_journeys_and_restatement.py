"""Purchase journeys, monthly closes, the recommendation backtest, basket pairs and delivery profiles, worked by hand."""

import datetime as dt
from decimal import Decimal
from itertools import combinations

from cartwheel.operators.analytics import recommendation_backtest
from cartwheel.operators.behaviour import frequently_bought_together, purchase_journeys
from cartwheel.operators.dashboard import revenue_restatement
from cartwheel.operators.quality import duplicate_profile, increment_exceptions
from cartwheel.operators.raw_load import convert, quarantine, raw_table

from .helpers import bag, feed, raw, ts


def day(text):
    return dt.date.fromisoformat(text)


def test_events_belong_to_the_next_purchase_day(spark):
    orders = raw(spark, "orders", [
        ("1", "9", "2024-01-10", "5.00", "o", ts()), ("2", "9", "2024-01-10", "1.50", "o", ts()),
        ("3", "9", "2024-01-20", "2.00", "o", ts()), ("4", None, "2024-01-20", "2.00", "o", ts()),
        ("5", "8", None, "2.00", "o", ts())])
    activity = raw(spark, "user_activity", [
        ("1", "9", " View ", "2024-01-02 10:00:00", "a", ts()), ("2", "9", "click", "2024-01-10 23:00:00", "a", ts()),
        ("3", "9", "view", "2024-01-21 00:00:00", "a", ts()), ("4", "8", "view", "2024-01-01 00:00:00", "a", ts())])
    assert bag(purchase_journeys(orders, activity)) == [
        ("9", day("2024-01-10"), 2, Decimal("6.50"), None, 2, 1, dt.datetime(2024, 1, 10, 23)),
        ("9", day("2024-01-20"), 1, Decimal("2.00"), 10, 0, 0, None)]


def test_each_close_knows_the_rows_landed_by_then(spark):
    rows = [("1", "9", "2024-01-05", "10.00", "o", dt.datetime(2024, 1, 31, 23)),
            ("1", "9", "2024-02-05", "12.00", "o", dt.datetime(2024, 3, 1)),     # corrected total and date
            ("2", "9", "2024-01-06", "7.00", "o", dt.datetime(2024, 1, 2)),
            ("2", "9", "2024-01-06", "-7.00", "o", dt.datetime(2024, 3, 2)),     # fails: the order is unknown again
            ("3", "9", None, "1.00", "o", dt.datetime(2024, 4, 1)),
            (None, "9", "2024-01-06", "7.00", "o", dt.datetime(2024, 1, 2))]
    jan, feb, mar, apr = (day(f"2024-0{m}-01") for m in range(1, 5))
    assert bag(revenue_restatement(raw(spark, "orders", rows))) == [
        (jan, jan, 2, Decimal("17.00")), (feb, jan, 2, Decimal("17.00")), (mar, feb, 1, Decimal("12.00")),
        (apr, feb, 1, Decimal("12.00")), (apr, None, 1, Decimal("1.00"))]


def test_backtest_counts_buyers_after_the_cutoff_once(spark):
    customers = spark.createDataFrame([("1",), ("2",), ("3",)], "customer_id string")
    mart = spark.createDataFrame([("a", day("2024-01-01"), 5), ("b", day("2024-05-01"), 9)],
                                 "product_id string, sales_date date, total_quantity_sold bigint")
    orders = spark.createDataFrame(
        [("1", "a", day("2024-01-01")), ("1", "a", day("2024-02-03")), ("2", "a", day("2024-02-02")),
         ("2", "a", day("2024-02-03")), ("3", "a", day("2024-09-01")), ("4", "a", day("2024-02-03")), ("3", "a", None)],
        "customer_id string, product_id string, order_date date")
    assert bag(recommendation_backtest(customers, orders, mart, "2024-02-01", 90)) == [("a", 5, 1, 2, 1, 0.5)]


def test_pairs_are_whole_when_a_large_order_is_split(spark):
    baskets = {"1": range(40), "2": range(0, 40, 3), "3": range(5), "4": range(2, 30)}
    rows = [(o, f"p{p}") for o, ps in baskets.items() for p in ps for _ in range(2)]
    orders = spark.createDataFrame(rows + [("5", None)], "order_id string, product_id string")
    expected = {}
    for ps in baskets.values():
        for pair in combinations(sorted(f"p{p}" for p in ps), 2):
            expected[pair] = expected.get(pair, 0) + 1
    found = {(r.product_a, r.product_b): r.orders_together
             for r in frequently_bought_together(orders, 2, part_size=7).collect()}
    assert found == {pair: n for pair, n in expected.items() if n >= 2}


def test_delivery_profile_counts_copies_records_and_changed_keys(spark):
    rows = [("1", "Ann", "A", None, "f1", ts()), ("1", "Ann", "A", None, "f1", ts()), ("1", "Ann", "A", None, "f2", ts(1)),
            ("1", "Ann", "B", None, "f3", ts(2)), (None, "Bo", "A", None, "f1", ts()), ("2", "Cy", "A", None, "f1", ts())]
    profile = duplicate_profile(raw(spark, "customers", rows), "customers")
    assert bag(profile) == [("customers", 6, 5, 4, 2, 1)]
    assert bag(duplicate_profile(raw(spark, "customers", rows[:0]), "customers")) == [("customers", 0, 0, 0, 0, 0)]


def test_every_landed_failure_is_logged_with_its_own_id(spark):
    rows = [("1", "9", "no date", "x", "o", ts())] * 2 + [
        ("2", "9", "2024-01-01", "-1.00", "o", ts()), ("2", "9", "2024-01-01", "3.00", "o", ts(1)),
        ("3", "9", "2024-01-01", "-1.00", "o/1", ts()), ("3", "9", "2024-01-01", "1.00", "o/2", ts())]  # superseded
    converted = convert(feed(spark, "orders", rows), "orders")
    log = increment_exceptions(quarantine(converted, "orders"), raw_table(converted, "orders"), "orders")
    assert bag(log, "business_key", "error_type", "failed_column", "landed_at") == [
        ("1", "VALUE_CHECK", "order_date", ts())] * 2 + [("1", "VALUE_CHECK", "total_amount", ts())] * 2 + [
        ("2", "VALUE_CHECK", "total_amount", ts())]
    assert log.select("error_id").distinct().count() == 5
