SELECT c.city, CAST(date_trunc('month', g.order_date) AS DATE) AS month,
               CAST(sum(g.total_amount) AS DECIMAL(38,0)) AS revenue, count(*) AS orders,
               count(DISTINCT g.customer_id) AS customers
        FROM order_grain g JOIN customer_mart c ON c.customer_id = g.customer_id
        GROUP BY 1, 2
