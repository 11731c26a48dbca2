"""Newest-row deduplication, rules and the insert-only merge."""

import datetime as dt

from cartwheel.operators.validation import merge_insert_only, survivors, validate

from .helpers import bag, raw, ts


def test_newest_row_wins_with_tie_breaks(spark):
    rows = [
        ("1", "old", "A", "2020-01-01", "c/a.csv", ts(0)),
        ("1", "new", "B", "2020-01-01", "c/a.csv", ts(5)),
        ("2", "x", "A", None, "c/a.csv", ts(1)),
        ("2", "x", "A", None, "c/b.csv", ts(1)),       # same time, greater file wins
        ("3", "a", None, None, "c/a.csv", ts(1)),
        ("3", "a", "Z", None, "c/a.csv", ts(1)),       # remaining fields break ties, NULL lowest
    ]
    out = survivors(raw(spark, "customers", rows), "customers")
    assert bag(out, "customer_id", "name", "city", "source_file") == [
        ("1", "new", "B", "c/a.csv"), ("2", "x", "A", "c/b.csv"), ("3", "a", "Z", "c/a.csv")]


def test_bad_newest_row_hides_good_older_row(spark):
    rows = [("1", "good", "A", None, "c/a.csv", ts(0)), ("1", None, "A", None, "c/a.csv", ts(1))]
    assert validate(raw(spark, "customers", rows), "customers").count() == 0


def test_price_and_total_boundaries(spark):
    products = [("1", "p", "c", "0.00", "p/a.csv", ts()), ("2", "p", "c", "0.01", "p/a.csv", ts()),
                ("3", "p", "c", None, "p/a.csv", ts()), (None, "p", "c", "5.00", "p/a.csv", ts())]
    assert bag(validate(raw(spark, "products", products), "products"), "product_id") == [("2",)]
    orders = [("1", "9", "2024-01-01", "0.00", "o/a.csv", ts()), ("2", "9", "2024-01-01", "-0.01", "o/a.csv", ts()),
              ("3", "9", "2024-01-01", None, "o/a.csv", ts())]
    assert bag(validate(raw(spark, "orders", orders), "orders"), "order_id") == [("1",)]


def test_null_key_group_yields_one_line(spark):
    items = [(None, "1", "1", "2", "i/a.csv", ts(0)), (None, "2", "1", "3", "i/a.csv", ts(1)),
             ("5", "1", "1", "1", "i/a.csv", ts(0))]
    out = validate(raw(spark, "order_items", items), "order_items")
    assert bag(out, "order_item_id", "order_id") == [("5", "1"), (None, "2")]


def test_insert_only_merge_is_null_safe_and_rerun_adds_nothing(spark):
    items = [(None, "1", "1", "2", "i/a.csv", ts(0)), ("5", "1", "1", "1", "i/a.csv", ts(0))]
    batch = validate(raw(spark, "order_items", items), "order_items")
    first = merge_insert_only(batch.limit(0), batch, ["order_item_id"])
    assert first.count() == 2
    again = merge_insert_only(first, batch, ["order_item_id"])
    assert again.count() == 0


def test_validated_columns(spark):
    rows = [("1", "n", "c", "2021-01-01", "c/a.csv", ts())]
    out = validate(raw(spark, "customers", rows), "customers")
    assert out.columns == ["customer_id", "name", "city", "signup_date", "_load_timestamp"]
    assert out.first()["signup_date"] == dt.date(2021, 1, 1)


def test_survivors_are_dealt_out_by_key_before_they_are_sorted(spark):
    """Sorting the large tasks that read a feed spills."""
    rows = [("1", "A", "X", "2024-01-01", "c/a.csv", ts(0)), ("1", "B", "X", "2024-01-01", "c/b.csv", ts(1))]
    for per_increment, names in ((False, ["B"]), (True, ["A", "B"])):
        out = survivors(raw(spark, "customers", rows), "customers", per_increment)
        plan = out._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == 1 and "Sort" not in plan[plan.index("Exchange"):]
        assert sorted(r["name"] for r in out.collect()) == names
