SELECT customer_id, name, last_order_date,
               CAST(date_diff('day', last_order_date, DATE '2025-01-01') AS INTEGER) AS days_inactive,
               CASE WHEN date_diff('day', last_order_date, DATE '2025-01-01') > 30 THEN 'CHURNED' ELSE 'ACTIVE' END
                 AS churn_status
        FROM customer_360
