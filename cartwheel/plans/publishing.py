"""Publishes the served datasets as stored tables behind catalog views.

A run writes every dataset into its own folder, `<warehouse>/served/<name>/run=<n>`,
each from those written before it, and moves the views only when all are
complete.  So clients read stored rows, all views show the same state of the
feeds, and a run that fails leaves the views on the last complete one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics, anomalies, dashboard, marts
from ..sources import tables
from .layers import Layers

#: The published datasets by layer. A later layer is made from the stored datasets of those before it.
SERVED = {
    "datamart": ("customer_mart", "order_mart", "product_mart", "customer_activity_mart", "anomaly_mart"),
    "analytics": ("customer_360", "customer_segmentation", "sales_insights", "churn_customers", "product_recommendations"),
    "dashboard": ("dashboard_kpis", "revenue_trend_monthly", "segment_distribution", "top_products_by_revenue", "anomaly_monitor"),
}


def _datasets(layers: Layers, stored: dict[str, DataFrame], as_of: str) -> dict[str, Callable[[], DataFrame]]:
    """How to make each dataset; `stored` holds those written so far."""
    def grain() -> DataFrame:
        return dashboard.order_grain(layers.validated["orders"])

    return {
        "customer_mart": lambda: layers.customer_mart,
        "order_mart": lambda: marts.order_mart(layers.shared_fact),
        "product_mart": lambda: marts.product_mart(layers.products, layers.shared_fact),
        "customer_activity_mart": lambda: marts.customer_activity_mart(layers.customer_history, layers.shared_fact),
        "anomaly_mart": lambda: layers.anomaly_mart,
        "customer_360": lambda: analytics.customer_360(stored["customer_mart"], stored["order_mart"], stored["anomaly_mart"]),
        "customer_segmentation": lambda: analytics.customer_segmentation(stored["customer_360"]),
        "sales_insights": lambda: analytics.sales_insights(stored["product_mart"]),
        "churn_customers": lambda: analytics.churn_customers(stored["customer_360"], as_of),
        "product_recommendations": lambda: analytics.product_recommendations(
            stored["customer_mart"], stored["order_mart"], analytics.popular_products(stored["product_mart"])),
        "dashboard_kpis": lambda: dashboard.dashboard_kpis(grain(), stored["customer_mart"]),
        "revenue_trend_monthly": lambda: dashboard.revenue_trend_monthly(grain()),
        "segment_distribution": lambda: dashboard.segment_distribution(stored["customer_segmentation"]),
        "top_products_by_revenue": lambda: dashboard.top_products_by_revenue(stored["sales_insights"]),
        "anomaly_monitor": lambda: anomalies.anomaly_monitor(stored["anomaly_mart"]),
    }


def publish_run(spark: SparkSession, layers: Layers, warehouse: str, as_of: str = "2025-01-01",
                database: str = "default") -> DataFrame:
    """Stores and publishes all served datasets; returns the number of rows behind each name.

    The views belong to `database` of the session catalog, so that other sessions see them too.  Temporary
    views of the same names would hide them in this session and are dropped.  Folders of earlier runs
    stay for clients that still read them.
    """
    names = [(layer, name) for layer, members in SERVED.items() for name in members]
    run = max((n for _, name in names for n in tables.child_numbers(spark, f"{warehouse}/served/{name}", "run")), default=0) + 1
    stored: dict[str, DataFrame] = {}
    make = _datasets(layers, stored, as_of)
    for _, name in names:
        stored[name] = spark.read.parquet(tables.write_snapshot(make[name](), f"{warehouse}/served/{name}", run))
    for _, name in names:
        folder = tables.qualified(spark, f"{warehouse}/served/{name}/run={run}")
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{folder}`")
        spark.catalog.dropTempView(name)
    rows = [(layer, name, spark.table(f"{database}.{name}").count()) for layer, name in names]
    return spark.createDataFrame(rows, "layer string, view_name string, rows bigint").coalesce(1)
