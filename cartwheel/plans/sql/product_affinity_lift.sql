WITH b AS (SELECT DISTINCT order_id, product_id FROM order_mart WHERE product_id IS NOT NULL),
n_orders AS (SELECT count(DISTINCT order_id) AS n FROM order_mart),
per_product AS (SELECT product_id, count(*) AS c FROM b GROUP BY 1),
pairs AS (
  SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
  FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
  GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.product_a, p.product_b, p.orders_together,
       p.orders_together / n.n AS support,
       p.orders_together / pa.c AS confidence_a_to_b,
       p.orders_together / pb.c AS confidence_b_to_a,
       p.orders_together * n.n / (pa.c * pb.c) AS lift
FROM pairs p, n_orders n, per_product pa, per_product pb
WHERE pa.product_id = p.product_a AND pb.product_id = p.product_b
