"""cartwheel: a Spark-native retail analytics pipeline.

Raw retail feeds (customers, products, orders, order lines, site activity) are
loaded into typed raw tables, deduplicated and validated, modelled as a star
schema with a type 2 customer dimension, screened for statistical anomalies,
and served as marts, analytics and dashboard datasets.  Every step is a
DataFrame transformation, so Catalyst plans the work and it scales out with
the cluster.
"""

__all__ = ["schemas"]
