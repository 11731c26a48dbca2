SELECT CAST(sum(total_amount) AS DECIMAL(38,0)) AS total_revenue, count(*) AS total_orders,
               (SELECT count(*) FROM customer_mart) AS total_customers,
               CASE WHEN count(*) > 0 THEN CAST(sum(total_amount) AS DOUBLE) / count(*) END AS avg_order_value
        FROM order_grain
