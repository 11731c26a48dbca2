"""Price changes against the sales around them, worked by hand."""

import datetime as dt
from decimal import Decimal

from cartwheel.operators.pricing import price_change_impact

from .helpers import bag


def test_units_around_each_change(spark):
    def at(month, day):
        return dt.datetime(2024, month, day, 6)

    history = spark.createDataFrame(
        [("a", Decimal("10.00"), at(1, 1), at(6, 1)), ("a", Decimal("12.00"), at(6, 1), at(6, 10)),
         ("a", Decimal("6.00"), at(6, 10), None), ("b", Decimal("4.00"), at(1, 1), at(8, 1)), ("b", Decimal("2.00"), at(8, 1), None)],
        "product_id string, price decimal(10,2), valid_from timestamp_ntz, valid_to timestamp_ntz")
    days = {"1": (2, 1), "2": (5, 3), "3": (5, 4), "4": (6, 1), "5": (6, 28), "6": (6, 29), "7": (7, 4), "8": (12, 1)}
    orders = spark.createDataFrame([(i, dt.date(2024, *d)) for i, d in days.items()] + [("9", None)], "order_id string, order_date date")
    items = spark.createDataFrame(
        [(i, "a", 10) for i in "123456"] + [("7", "b", 4), ("8", "b", 1), ("9", "a", 99), ("5", None, 7), ("none", "a", 5)],
        "order_id string, product_id string, quantity bigint")
    found = price_change_impact(history, orders, items)
    assert bag(found, "product_id", "changed_at", "units_before", "units_after", "comparable") == [
        ("a", at(6, 1), 10, 20, False), ("a", at(6, 10), 10, 20, False), ("b", at(8, 1), 4, 0, True)]
    by_time = {r.changed_at: r.elasticity for r in found.collect()}
    assert round(by_time[at(6, 1)], 6) == 5 and round(by_time[at(6, 10)], 6) == -2 and by_time[at(8, 1)] == 2
    assert {r.comparable for r in price_change_impact(history, orders.limit(0), items).collect()} == {False}
