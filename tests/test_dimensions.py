"""Type 2 customers, type 1 products, price history and the calendar."""

import datetime as dt
import decimal

from cartwheel.operators import dimensions

from .helpers import bag, raw, ts


def _history(spark, rows):
    return dimensions.customer_history(raw(spark, "customers", rows))


def test_versions_open_on_name_or_city_change_only(spark):
    rows = [
        ("1", "Ann", "A", "2020-01-01", "c/1.csv", ts(0)),
        ("1", "Ann", "A", "2020-02-02", "c/2.csv", ts(1)),   # signup date is not tracked
        ("1", "Ann", None, None, "c/3.csv", ts(2)),          # to NULL is no change
        ("1", "Ann", "B", None, "c/4.csv", ts(3)),           # compared with the open version's A
        ("1", "Bea", "B", None, "c/5.csv", ts(4)),           # name change
        ("2", "Cy", None, None, "c/1.csv", ts(0)),
        ("2", "Cy", "C", None, "c/2.csv", ts(1)),            # from NULL is no change
        ("2", "Cy", "D", None, "c/3.csv", ts(2)),            # still compared with NULL
    ]
    h = _history(spark, rows)
    got = bag(h, "customer_id", "name", "city", "effective_start", "effective_end", "is_current")
    assert got == [
        ("1", "Ann", "A", ts(0), ts(3), False),
        ("1", "Ann", "B", ts(3), ts(4), False),
        ("1", "Bea", "B", ts(4), None, True),
        ("2", "Cy", None, ts(0), None, True),
    ]


def test_failing_rows_and_missing_keys_change_nothing(spark):
    rows = [("1", "Ann", "A", None, "c/1.csv", ts(0)),
            ("1", None, "B", None, "c/2.csv", ts(1)),   # fails the rule: no increment for key 1
            ("2", "Bo", "X", None, "c/2.csv", ts(1))]
    h = _history(spark, rows)
    assert bag(h, "customer_id", "city", "is_current") == [("1", "A", True), ("2", "X", True)]


def test_laws_one_current_row_and_gap_free_intervals(spark, data_dir):
    from cartwheel.plans.layers import Layers

    h = Layers(spark, f"{data_dir}/sf0.01").customer_history.collect()
    by_key = {}
    for r in h:
        by_key.setdefault(r["customer_id"], []).append(r)
    assert len({r["customer_sk"] for r in h}) == len(h)
    for versions in by_key.values():
        versions.sort(key=lambda r: r["effective_start"])
        assert sum(r["is_current"] for r in versions) == 1
        assert versions[-1]["is_current"] and versions[-1]["effective_end"] is None
        for a, b in zip(versions, versions[1:]):
            assert a["effective_end"] == b["effective_start"]


def test_surrogate_keys_stable_when_increments_arrive(spark):
    early = [("1", "Ann", "A", None, "c/1.csv", ts(0)), ("2", "Bo", "B", None, "c/1.csv", ts(0))]
    later = early + [("1", "Ann", "Z", None, "c/2.csv", ts(1)), ("3", "Cy", "C", None, "c/2.csv", ts(1))]
    before = {(r["customer_id"], r["effective_start"]): r["customer_sk"] for r in _history(spark, early).collect()}
    after = {(r["customer_id"], r["effective_start"]): r["customer_sk"] for r in _history(spark, later).collect()}
    assert all(after[k] == v for k, v in before.items())
    assert len(set(after.values())) == len(after)


def test_product_dimension_overwrites_with_nulls_and_keeps_keys(spark):
    rows = [("1", "Lamp", "Home", "10.00", "p/1.csv", ts(0)),
            ("2", "Mug", "Home", "5.00", "p/1.csv", ts(0)),
            ("1", "Lamp", None, "12.00", "p/2.csv", ts(1)),
            ("2", "Mug", "Home", "-1.00", "p/2.csv", ts(1))]   # failing update is ignored
    d = dimensions.product_dimension(raw(spark, "products", rows))
    got = {r["product_id"]: (r["category"], r["price"]) for r in d.collect()}
    assert got == {"1": (None, decimal.Decimal("12.00")), "2": ("Home", decimal.Decimal("5.00"))}


def test_price_history_collapses_equal_runs(spark):
    rows = [("1", "L", "H", "10.00", "p/1.csv", ts(0)), ("1", "L", "H", "10.00", "p/2.csv", ts(1)),
            ("1", "L", "H", "12.00", "p/3.csv", ts(2)), ("1", "L", "H", "10.00", "p/4.csv", ts(3))]
    h = dimensions.product_price_history(raw(spark, "products", rows))
    assert bag(h, "price", "valid_from", "valid_to") == [
        (decimal.Decimal("10.00"), ts(0), ts(2)), (decimal.Decimal("10.00"), ts(3), None),
        (decimal.Decimal("12.00"), ts(2), ts(3))]


def test_dim_date_covers_every_day(spark):
    orders = spark.createDataFrame([(dt.date(2024, 2, 27),), (dt.date(2024, 3, 2),), (None,)], "order_date date")
    d = dimensions.dim_date(orders).orderBy("date").collect()
    assert [r["date"] for r in d] == [dt.date(2024, 2, 27) + dt.timedelta(days=i) for i in range(5)]
    assert (d[2]["month"], d[2]["day"], d[2]["quarter"]) == (2, 29, 1)
    assert dimensions.dim_date(orders.filter("order_date is null")).count() == 0


def test_scd2_and_scd1_steps(spark):
    empty_c = spark.createDataFrame([], (
        "customer_sk bigint, customer_id string, name string, city string, signup_date date, "
        "effective_start timestamp_ntz, effective_end timestamp_ntz, is_current boolean"))
    src1 = spark.createDataFrame([("1", "Ann", "A", None), ("2", "Bo", None, None)],
                                 "customer_id string, name string, city string, signup_date date")
    d1 = dimensions.scd2_apply(empty_c, src1, ts(0)).cache()
    src2 = spark.createDataFrame([("1", "Ann", "B", None), ("2", "Bo", "Q", None)],
                                 "customer_id string, name string, city string, signup_date date")
    d2 = dimensions.scd2_apply(d1, src2, ts(1))
    got = bag(d2, "customer_id", "city", "effective_start", "effective_end", "is_current")
    assert got == [("1", "A", ts(0), ts(1), False), ("1", "B", ts(1), None, True), ("2", None, ts(0), None, True)]
    sks = [r["customer_sk"] for r in d2.collect()]
    assert len(set(sks)) == 3


def test_applying_increments_equals_a_full_rebuild(spark, data_dir):
    from cartwheel.plans.layers import Layers
    from pyspark.sql import functions as F

    layers = Layers(spark, f"{data_dir}/sf0.01")
    for entity, full, update, key in (
        ("customers", dimensions.customer_history, dimensions.customer_history_update, "customer_sk"),
        ("products", dimensions.product_dimension, dimensions.product_dimension_update, "product_sk"),
    ):
        raw_all = layers.raw(entity)
        cuts = ["2022-06-30 00:00:00", "2024-01-31 00:00:00"]
        ts = F.col("_load_timestamp")
        parts = [raw_all.filter(ts <= F.lit(cuts[0]).cast("timestamp_ntz")),
                 raw_all.filter((ts > F.lit(cuts[0]).cast("timestamp_ntz")) & (ts <= F.lit(cuts[1]).cast("timestamp_ntz"))),
                 raw_all.filter(ts > F.lit(cuts[1]).cast("timestamp_ntz"))]
        dim = full(parts[0]).cache()
        for part in parts[1:]:
            dim = update(dim, part).cache()
        assert bag(dim) == bag(full(raw_all).select(*dim.columns)), entity
