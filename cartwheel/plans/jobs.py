"""One job per published dataset.

Every job takes a session and the folder holding the landed feed tables and
returns the dataset as a lazy DataFrame, built from the feeds through the
pipeline layers.  Parameters with defaults (dates, thresholds, k) are the
business settings of the dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import analytics, anomalies, behaviour, dashboard, dimensions, facts, forecasts, marts, pricing, quality
from ..schemas import ENTITIES
from .layers import Layers

# --- raw loads -------------------------------------------------------------


def raw_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Typed raw customers; unconvertible records skipped."""
    return Layers(spark, feeds_dir).raw("customers")


def raw_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Layers(spark, feeds_dir).raw("products")


def raw_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Layers(spark, feeds_dir).raw("orders")


def raw_order_items(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Layers(spark, feeds_dir).raw("order_items")


def raw_user_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Layers(spark, feeds_dir).raw("user_activity")


def load_quarantine(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every landed record of every feed that fails type conversion."""
    q = Layers(spark, feeds_dir).quarantines
    out = None
    for e in ENTITIES:
        out = q[e] if out is None else out.unionByName(q[e])
    return out


# --- validated -------------------------------------------------------------


def validated_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Layers(spark, feeds_dir).validated["customers"]


def validated_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Layers(spark, feeds_dir).validated["products"]


def validated_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Layers(spark, feeds_dir).validated["orders"]


def validated_order_items(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Layers(spark, feeds_dir).validated["order_items"]


def validated_user_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Layers(spark, feeds_dir).validated["user_activity"]


# --- curated ---------------------------------------------------------------


def customer_dimension_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Layers(spark, feeds_dir).customer_history


def product_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Layers(spark, feeds_dir).products


def calendar_dimension(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return dimensions.dim_date(Layers(spark, feeds_dir).validated["orders"])


def order_fact(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Layers(spark, feeds_dir).fact


def allocated_order_lines(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return facts.allocated_order_lines(Layers(spark, feeds_dir).fact_lines)


def order_fact_point_in_time(spark: SparkSession, feeds_dir: str) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    return facts.point_in_time_customers(layers.fact, layers.customer_history)


def product_price_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return dimensions.product_price_history(Layers(spark, feeds_dir).raws["products"])


# --- anomalies -------------------------------------------------------------


def anomaly_thresholds(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return anomalies.sigma_thresholds(Layers(spark, feeds_dir).fact)


def high_order_value_anomalies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return anomalies.high_order_value(Layers(spark, feeds_dir).fact)


def high_quantity_anomalies(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return anomalies.high_quantity(Layers(spark, feeds_dir).fact)


def top_decile_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return anomalies.top_decile_orders(Layers(spark, feeds_dir).fact)


def high_customer_activity(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return anomalies.high_customer_activity(Layers(spark, feeds_dir).validated["user_activity"])


def anomaly_log(spark: SparkSession, feeds_dir: str, run_ts=None) -> DataFrame:
    """All anomaly rule hits with ids; detection time defaults to the newest landing."""
    return Layers(spark, feeds_dir, run_ts).anomaly_log


def anomaly_mart(spark: SparkSession, feeds_dir: str, run_ts=None) -> DataFrame:
    return Layers(spark, feeds_dir, run_ts).anomaly_mart


def anomaly_monitor(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return anomalies.anomaly_monitor(Layers(spark, feeds_dir).anomaly_mart)


def anomaly_trend_daily(spark: SparkSession, feeds_dir: str) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    return anomalies.anomaly_trend_daily(layers.anomaly_mart, layers.shared_fact)


# --- marts and analytics ---------------------------------------------------


def customer_mart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Layers(spark, feeds_dir).customer_mart


def order_mart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Layers(spark, feeds_dir).order_mart


def product_mart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return Layers(spark, feeds_dir).product_mart


def customer_activity_mart(spark: SparkSession, feeds_dir: str) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    return marts.customer_activity_mart(layers.customer_history, layers.fact)


def _c360(layers: Layers) -> DataFrame:
    anomalies_served = layers.anomaly_mart  # writes the fact once; the order mart then reads it
    return analytics.customer_360(layers.customer_mart, layers.order_mart, anomalies_served)


def customer_360(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return _c360(Layers(spark, feeds_dir))


def customer_segmentation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.customer_segmentation(_c360(Layers(spark, feeds_dir)))


def sales_insights(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return analytics.sales_insights(Layers(spark, feeds_dir).product_mart)


def churn_customers(spark: SparkSession, feeds_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    return analytics.churn_customers(_c360(Layers(spark, feeds_dir)), as_of)


def popular_products(spark: SparkSession, feeds_dir: str, k: int = 5) -> DataFrame:
    return analytics.popular_products(Layers(spark, feeds_dir).product_mart, k)


def product_recommendations(spark: SparkSession, feeds_dir: str, k: int = 5) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    popular = analytics.popular_products(layers.product_mart, k)
    return analytics.product_recommendations(layers.customer_mart, layers.order_mart, popular)


# --- dashboard -------------------------------------------------------------


def _grain(layers: Layers) -> DataFrame:
    return dashboard.order_grain(layers.validated["orders"])


def dashboard_kpis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    return dashboard.dashboard_kpis(_grain(layers), layers.customer_mart)


def revenue_trend_monthly(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return dashboard.revenue_trend_monthly(_grain(Layers(spark, feeds_dir)))


def segment_distribution(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return dashboard.segment_distribution(analytics.customer_segmentation(_c360(Layers(spark, feeds_dir))))


def top_products_by_revenue(spark: SparkSession, feeds_dir: str, n: int = 10) -> DataFrame:
    return dashboard.top_products_by_revenue(analytics.sales_insights(Layers(spark, feeds_dir).product_mart), n)


def city_monthly_revenue(spark: SparkSession, feeds_dir: str) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    return dashboard.city_monthly_revenue(_grain(layers), layers.customer_mart)


def category_revenue_share(spark: SparkSession, feeds_dir: str) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    return dashboard.category_revenue_share(facts.allocated_line_context(layers.fact_lines), layers.products)


# --- behaviour -------------------------------------------------------------


def customer_cohort_retention(spark: SparkSession, feeds_dir: str) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    return behaviour.customer_cohort_retention(layers.customer_mart, layers.order_mart)


def rfm_scores(spark: SparkSession, feeds_dir: str, as_of: str = "2025-01-01") -> DataFrame:
    layers = Layers(spark, feeds_dir)
    return behaviour.rfm_scores(layers.customer_mart, layers.order_mart, as_of)


def signup_to_first_order(spark: SparkSession, feeds_dir: str) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    return behaviour.signup_to_first_order(layers.customer_mart, layers.order_mart)


def browsers_without_orders(spark: SparkSession, feeds_dir: str) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    v = layers.validated
    return behaviour.browsers_without_orders(layers.customer_mart, v["user_activity"], v["orders"])


def daily_activity_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return behaviour.daily_activity_counts(Layers(spark, feeds_dir).validated["user_activity"])


def customer_sessions(spark: SparkSession, feeds_dir: str, gap_minutes: int = 30) -> DataFrame:
    return behaviour.customer_sessions(Layers(spark, feeds_dir).validated["user_activity"], gap_minutes)


def frequently_bought_together(spark: SparkSession, feeds_dir: str, min_support: int = 3) -> DataFrame:
    return behaviour.frequently_bought_together(Layers(spark, feeds_dir).order_mart, min_support)


def approx_daily_active_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return behaviour.approx_daily_active_customers(Layers(spark, feeds_dir).validated["user_activity"])


def approx_order_value_quantiles(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return behaviour.approx_order_value_quantiles(Layers(spark, feeds_dir).validated["orders"])


def approx_distinct_buyers_per_product(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return behaviour.approx_distinct_buyers_per_product(Layers(spark, feeds_dir).order_mart)


# --- governance ------------------------------------------------------------


def dq_exception_log(spark: SparkSession, feeds_dir: str) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    return quality.exception_log(layers.quarantines, layers.raws, layers.validated)


def dq_exception_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.exception_summary(dq_exception_log(spark, feeds_dir))


def referential_integrity_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return quality.referential_integrity_report(Layers(spark, feeds_dir).validated)


def dq_reconciliation(spark: SparkSession, feeds_dir: str) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    out = None
    for e in ENTITIES:
        part = quality.reconciliation(layers.converted(e), layers.raws[e], e)
        out = part if out is None else out.unionByName(part)
    return out


def feed_duplicate_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    out = None
    for e in ENTITIES:
        part = quality.duplicate_profile(layers.raws[e], e)
        out = part if out is None else out.unionByName(part)
    return out


def late_data_report(spark: SparkSession, feeds_dir: str) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    return quality.late_data_report(layers.raws["orders"], layers.raws["user_activity"])


def category_daily_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    return marts.category_daily_sales(layers.products, layers.fact)


# --- scheduled runs and change capture -------------------------------------


def data_quality_job(spark: SparkSession, feeds_dir: str, warehouse: str | None = None) -> DataFrame:
    """Raw -> validated run; a new warehouse under the checkpoint folder by default."""
    from ..config import scratch_dir
    from .runs import data_quality_run

    return data_quality_run(spark, Layers(spark, feeds_dir), warehouse or scratch_dir(spark, "warehouse"))


def curated_load_job(spark: SparkSession, feeds_dir: str, warehouse: str | None = None, run_ts=None) -> DataFrame:
    """Validated -> curated run, after a data quality run into the same warehouse."""
    from ..config import scratch_dir
    from .runs import curated_load_run, data_quality_run

    layers = Layers(spark, feeds_dir, run_ts)
    warehouse = warehouse or scratch_dir(spark, "warehouse")
    data_quality_run(spark, layers, warehouse)
    return curated_load_run(spark, warehouse, layers.run_ts)


def raw_order_changes(spark: SparkSession, feeds_dir: str, after=None, upto=None) -> DataFrame:
    """Raw orders loaded in (after, upto]; open bounds when None."""
    from ..streaming.capture import changes

    return changes(Layers(spark, feeds_dir).raw("orders"), after, upto)


# --- learned models --------------------------------------------------------


def churn_propensity(spark: SparkSession, feeds_dir: str, cutoff: str = "2024-09-30") -> DataFrame:
    from ..operators import models

    layers = Layers(spark, feeds_dir)
    return models.churn_propensity(layers.customer_mart, layers.order_mart, layers.validated["user_activity"], cutoff)


def demand_forecast(spark: SparkSession, feeds_dir: str, first_month: str = "2024-10-01", months: int = 3) -> DataFrame:
    """Units that each product is expected to sell in each of the next months."""
    layers = Layers(spark, feeds_dir)
    return forecasts.demand_forecast(layers.fact, layers.products, first_month, months)


def customer_lifetime_value(spark: SparkSession, feeds_dir: str, cutoff: str = "2023-12-31", horizon: int = 365) -> DataFrame:
    """What each customer is expected to spend in the year after `cutoff`."""
    layers = Layers(spark, feeds_dir)
    return forecasts.customer_lifetime_value(layers.customer_mart, layers.validated["orders"], cutoff, horizon)


def customer_value_clusters(spark: SparkSession, feeds_dir: str) -> DataFrame:
    from ..operators import models

    layers = Layers(spark, feeds_dir)
    return models.customer_value_clusters(layers.customer_mart, layers.order_mart)


def collaborative_recommendations(spark: SparkSession, feeds_dir: str, k: int = 5) -> DataFrame:
    from ..operators import models

    layers = Layers(spark, feeds_dir)
    return models.collaborative_recommendations(layers.customer_mart, layers.products, layers.order_mart, k)


def anomaly_detection_job(spark: SparkSession, feeds_dir: str, warehouse: str | None = None,
                          run_ts=None) -> DataFrame:
    """Raw -> validated -> curated -> anomaly log, as three scheduled runs into one warehouse."""
    from ..config import scratch_dir
    from .runs import anomaly_detection_run, curated_load_run, data_quality_run

    layers = Layers(spark, feeds_dir, run_ts)
    warehouse = warehouse or scratch_dir(spark, "warehouse")
    data_quality_run(spark, layers, warehouse)
    curated_load_run(spark, warehouse, layers.run_ts)
    return anomaly_detection_run(spark, warehouse, layers.run_ts)


def dashboard_publish_job(spark: SparkSession, feeds_dir: str, warehouse: str | None = None) -> DataFrame:
    """Publishes marts, analytics and dashboard datasets by name; returns the rows behind each name."""
    from ..config import scratch_dir
    from .publishing import publish_run

    return publish_run(spark, Layers(spark, feeds_dir), warehouse or scratch_dir(spark, "warehouse"))


def product_affinity_lift(spark: SparkSession, feeds_dir: str, min_support: int = 3) -> DataFrame:
    return behaviour.product_affinity_lift(Layers(spark, feeds_dir).order_mart, min_support)


def purchase_journeys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    v = Layers(spark, feeds_dir).validated
    return behaviour.purchase_journeys(v["orders"], v["user_activity"])


def revenue_restatement(spark: SparkSession, feeds_dir: str) -> DataFrame:
    return dashboard.revenue_restatement(Layers(spark, feeds_dir).raw("orders"))


def recommendation_backtest(spark: SparkSession, feeds_dir: str, cutoff: str = "2024-09-30", window: int = 90,
                            k: int = 5) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    layers.shared_fact  # written once; both marts read it
    return analytics.recommendation_backtest(
        layers.customer_mart, layers.order_mart, marts.product_mart(layers.products, layers.shared_fact), cutoff, window, k)


def price_change_impact(spark: SparkSession, feeds_dir: str, window: int = 28) -> DataFrame:
    layers = Layers(spark, feeds_dir)
    v = layers.validated
    return pricing.price_change_impact(dimensions.product_price_history(layers.raws["products"]), v["orders"], v["order_items"], window)
