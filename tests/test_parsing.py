"""Conversion of landed text fields into typed raw rows."""

import datetime as dt
import decimal

from cartwheel.operators.raw_load import convert, quarantine, raw_table

from .helpers import bag, feed, ts


def test_trim_empty_and_key_normalisation(spark):
    rows = [(" 12.0 ", "  Ann  Lee ", "", "2021-03-04 00:00:00", "c/1.csv", ts()),
            ("7", None, "   ", "2021-03-05", "c/1.csv", ts()),
            ("1.50", "x", "y", None, "c/1.csv", ts()),
            ("-3.0", "x", "y", None, "c/1.csv", ts())]
    out = raw_table(convert(feed(spark, "customers", rows), "customers"), "customers")
    got = bag(out, "customer_id", "name", "city", "signup_date")
    assert got == sorted([
        ("12", "Ann  Lee", None, dt.date(2021, 3, 4)),
        ("7", None, None, dt.date(2021, 3, 5)),
        ("1.50", "x", "y", None),
        ("-3.0", "x", "y", None),
    ], key=lambda t: tuple((x is None, str(x)) for x in t))


def test_bad_dates_are_skipped_and_quarantined(spark):
    bad = ["invalid_date", "2023-02-30", "2022", "13/07/2021", "2021-1-05", "2021-01-05T00:00:00"]
    rows = [(str(i), "n", "c", v, "c/1.csv", ts()) for i, v in enumerate(bad)]
    rows.append(("99", "n", "c", "2024-02-29", "c/1.csv", ts()))
    conv = convert(feed(spark, "customers", rows), "customers")
    assert bag(raw_table(conv, "customers"), "customer_id") == [("99",)]
    q = quarantine(conv, "customers")
    assert sorted(r["record_key"] for r in q.collect()) == sorted(str(i) for i in range(len(bad)))
    assert {tuple(r["failed_columns"]) for r in q.collect()} == {("signup_date",)}


def test_money_and_count_shapes(spark):
    rows = [("1", "1", "2024-01-01", v, "o/1.csv", ts()) for v in
            ["12.5", "-3.00", "0", "12345678.99", "123456789.00", "12.5.0", "n/a", "1.234", None]]
    rows = [(str(i),) + r[1:] for i, r in enumerate(rows)]
    out = raw_table(convert(feed(spark, "orders", rows), "orders"), "orders")
    amounts = sorted((r["order_id"], r["total_amount"]) for r in out.collect())
    assert amounts == [("0", decimal.Decimal("12.50")), ("1", decimal.Decimal("-3.00")),
                       ("2", decimal.Decimal("0.00")), ("3", decimal.Decimal("12345678.99")), ("8", None)]
    items = [(str(i), "1", "1", v, "i/1.csv", ts()) for i, v in
             enumerate(["3", "-2", "0", "9223372036854775807", "9223372036854775808", "1.5", "two", "3 units"])]
    got = sorted((r["order_item_id"], r["quantity"]) for r in raw_table(
        convert(feed(spark, "order_items", items), "order_items"), "order_items").collect())
    assert got == [("0", 3), ("1", -2), ("2", 0), ("3", 9223372036854775807)]


def test_times_accept_bare_dates_and_reject_impossible_clocks(spark):
    vals = ["2023-05-06 07:08:09", "2023-05-06", "2023-05-06 24:00:00", "2023-05-06 10:61:00",
            "1700000000", "yesterday 10:00", "2023-02-29 01:00:00"]
    rows = [(str(i), "1", "view", v, "a/1.csv", ts()) for i, v in enumerate(vals)]
    out = raw_table(convert(feed(spark, "user_activity", rows), "user_activity"), "user_activity")
    got = sorted((r["activity_id"], r["activity_time"]) for r in out.collect())
    assert got == [("0", dt.datetime(2023, 5, 6, 7, 8, 9)), ("1", dt.datetime(2023, 5, 6))]


def test_raw_plus_quarantine_equals_landed(spark, data_dir):
    from cartwheel.plans.layers import Layers

    layers = Layers(spark, f"{data_dir}/sf0.001")
    for entity in ("customers", "orders", "user_activity"):
        landed = layers.feed(entity).count()
        assert layers.raw(entity).count() + layers.quarantine(entity).count() == landed
