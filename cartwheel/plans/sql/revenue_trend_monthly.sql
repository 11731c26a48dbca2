SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
               CAST(sum(total_amount) AS DECIMAL(38,0)) AS revenue, count(*) AS orders
        FROM order_grain GROUP BY 1
