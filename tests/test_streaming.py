"""Streaming ingest and validation over landed files, with restarts and retries."""

import os
import tempfile

from pyspark.sql import functions as F
from cartwheel.streaming import aggregates

from .helpers import feed, raw, ts


def _land(spark, folder, entity, rows):
    feed(spark, entity, rows).coalesce(1).write.mode("append").parquet(folder)


def test_running_sums_count_late_rows_in_their_group(spark):
    root = tempfile.mkdtemp(prefix="agg-test-")
    table = f"{root}/daily"
    d1 = spark.createDataFrame([("2024-01-01", 5, 1)], "order_date string, revenue int, orders int").select(
        F.col("order_date").cast("date"), F.col("revenue").cast("decimal(38,2)"), F.col("orders").cast("bigint"))
    aggregates.merge_sums(spark, table, 0, d1, ["order_date"], aggregates.DAILY_REVENUE)
    aggregates.merge_sums(spark, table, 1, d1, ["order_date"], aggregates.DAILY_REVENUE)
    aggregates.merge_sums(spark, table, 1, d1, ["order_date"], aggregates.DAILY_REVENUE)   # retry
    got = aggregates.latest(spark, table, aggregates.DAILY_REVENUE).collect()
    assert [(str(r["revenue"]), r["orders"]) for r in got] == [("10.00", 2)]


def test_change_capture_windows_partition_the_table_and_positions_advance(spark):
    from cartwheel.streaming.capture import changes, commit, position

    rows = [(str(i), "9", "2024-01-01", "1.00", f"o/{i}.csv", ts(i)) for i in range(6)]
    raw_orders = raw(spark, "orders", rows)
    root = tempfile.mkdtemp(prefix="capture-test-")
    table = f"{root}/positions"
    seen = []
    for batch, upto in enumerate((ts(1), ts(3), ts(5))):
        after = position(spark, table, "fact")
        window = changes(raw_orders, after, upto)
        seen += [r["order_id"] for r in window.collect()]
        commit(spark, table, "fact", upto, batch)
    assert sorted(seen) == [str(i) for i in range(6)]
    assert position(spark, table, "fact") == ts(5)
    assert changes(raw_orders, ts(5), None).count() == 0
