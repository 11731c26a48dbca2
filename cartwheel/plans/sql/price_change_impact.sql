WITH periods AS (
    SELECT product_id, price, _load_timestamp AS changed_at, CAST(_load_timestamp AS DATE) AS day,
           lag(price) OVER (PARTITION BY product_id ORDER BY _load_timestamp) AS old_price
    FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY _load_timestamp) AS prev FROM inc_products)
    WHERE prev IS DISTINCT FROM price
), measured AS (
    SELECT c.*,
           (SELECT coalesce(sum(quantity), 0) FROM fact f
            WHERE f.product_id = c.product_id AND f.order_date >= c.day - 28 AND f.order_date < c.day) AS units_before,
           (SELECT coalesce(sum(quantity), 0) FROM fact f
            WHERE f.product_id = c.product_id AND f.order_date >= c.day AND f.order_date < c.day + 28) AS units_after,
           (SELECT count(*) FROM periods o WHERE o.product_id = c.product_id AND o.changed_at <> c.changed_at
                AND o.day BETWEEN c.day - 28 AND c.day + 27) AS others
    FROM periods c WHERE old_price IS NOT NULL
)
SELECT product_id, changed_at, old_price, price AS new_price, CAST(units_before AS BIGINT) AS units_before,
       CAST(units_after AS BIGINT) AS units_after,
       CASE WHEN units_before > 0 THEN
           (CAST(units_after AS DOUBLE) / CAST(units_before AS DOUBLE) - 1) / (CAST(price AS DOUBLE) / CAST(old_price AS DOUBLE) - 1)
       END AS elasticity,
       others = 0 AND day - 28 >= (SELECT min(order_date) FROM fact) AND day + 27 <= (SELECT max(order_date) FROM fact) AS comparable
FROM measured
