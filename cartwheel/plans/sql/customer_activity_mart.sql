SELECT c.customer_id, c.name, c.city, f.order_date AS activity_date,
               count(DISTINCT f.order_id) AS total_orders, CAST(sum(f.total_amount) AS DECIMAL(38,0)) AS total_spent,
               avg(CAST(f.total_amount AS DOUBLE)) AS avg_order_value
        FROM dim_customers c LEFT JOIN fact f ON f.customer_sk = c.customer_sk
        GROUP BY ALL
