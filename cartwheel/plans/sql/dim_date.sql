SELECT CAST(d AS DATE) AS date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
               CAST(day(d) AS INTEGER) AS day, CAST(quarter(d) AS INTEGER) AS quarter
        FROM (SELECT min(order_date) AS lo, max(order_date) AS hi FROM val_orders) s,
             generate_series(CAST(s.lo AS TIMESTAMP), CAST(s.hi AS TIMESTAMP), INTERVAL 1 DAY) g(d)
        WHERE s.lo IS NOT NULL
