SELECT c.customer_id, c.signup_date, min(o.order_date) AS first_order_date,
               CAST(date_diff('day', c.signup_date, min(o.order_date)) AS INTEGER) AS days_to_first_order
        FROM customer_mart c JOIN order_mart o ON o.customer_id = c.customer_id
        WHERE o.order_date IS NOT NULL GROUP BY 1, 2
