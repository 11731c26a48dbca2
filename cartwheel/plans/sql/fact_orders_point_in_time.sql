SELECT f.order_id, f.order_item_id, f.customer_id,
               CASE WHEN f.order_date IS NOT NULL THEN coalesce(m.effective_start, e.effective_start) END AS version_start,
               CASE WHEN f.order_date IS NOT NULL THEN CASE WHEN m.customer_id IS NOT NULL THEN m.name ELSE e.name END END AS name,
               CASE WHEN f.order_date IS NOT NULL THEN CASE WHEN m.customer_id IS NOT NULL THEN m.city ELSE e.city END END AS city
        FROM fact f
        LEFT JOIN dim_customers m ON m.customer_id = f.customer_id
             AND m.effective_start <= CAST(f.order_date AS TIMESTAMP)
             AND (m.effective_end IS NULL OR CAST(f.order_date AS TIMESTAMP) < m.effective_end)
        LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY effective_start) AS rn
                                  FROM dim_customers) WHERE rn = 1) e ON e.customer_id = f.customer_id
