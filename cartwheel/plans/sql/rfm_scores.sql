WITH per_order AS (
          SELECT customer_id, order_id, max(order_date) AS d, max(total_amount) AS t FROM order_mart
          WHERE customer_id IN (SELECT customer_id FROM customer_mart) GROUP BY 1, 2),
        c AS (
          SELECT customer_id, CAST(date_diff('day', max(d), DATE '2025-01-01') AS INTEGER) AS recency_days,
                 count(*) AS frequency, CAST(sum(t) AS DECIMAL(38,0)) AS monetary
          FROM per_order GROUP BY 1),
        n AS (SELECT count(*) AS n FROM c)
        SELECT customer_id, recency_days, frequency, monetary,
               CAST(5 - floor((row_number() OVER (ORDER BY recency_days ASC NULLS LAST, customer_id) - 1) * 5 / n) AS INTEGER) AS r_score,
               CAST(5 - floor((row_number() OVER (ORDER BY frequency DESC, customer_id) - 1) * 5 / n) AS INTEGER) AS f_score,
               CAST(5 - floor((row_number() OVER (ORDER BY monetary DESC, customer_id) - 1) * 5 / n) AS INTEGER) AS m_score
        FROM c, n
