"""Publishes the marts and analytics as named views for SQL clients."""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..operators import analytics, marts
from .layers import Layers


def publish_views(spark: SparkSession, layers: Layers, as_of: str = "2025-01-01") -> list[str]:
    """Registers the served datasets as temporary views; returns their names."""
    c360 = analytics.customer_360(layers.customer_mart, layers.order_mart, layers.anomaly_mart)
    popular = analytics.popular_products(layers.product_mart)
    views = {
        "customer_mart": layers.customer_mart,
        "order_mart": layers.order_mart,
        "product_mart": layers.product_mart,
        "customer_activity_mart": marts.customer_activity_mart(layers.customer_history, layers.fact),
        "anomaly_mart": layers.anomaly_mart,
        "customer_360": c360,
        "customer_segmentation": analytics.customer_segmentation(c360),
        "sales_insights": analytics.sales_insights(layers.product_mart),
        "churn_customers": analytics.churn_customers(c360, as_of),
        "popular_products": popular,
        "product_recommendations": analytics.product_recommendations(layers.customer_mart, layers.order_mart, popular),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
