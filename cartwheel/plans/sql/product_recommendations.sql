SELECT c.customer_id, p.product_id AS recommended_product
        FROM customer_mart c CROSS JOIN popular_products p
        WHERE NOT EXISTS (SELECT 1 FROM order_mart o WHERE o.customer_id = c.customer_id
                          AND o.product_id = p.product_id)
