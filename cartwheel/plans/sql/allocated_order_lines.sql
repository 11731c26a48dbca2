SELECT order_id, order_item_id, product_id, quantity,
               CASE WHEN quantity IS NULL THEN CAST(order_total AS DOUBLE)
                    ELSE CAST(order_total AS DOUBLE) * quantity / sum(quantity) OVER (PARTITION BY order_id)
               END AS allocated_amount
        FROM fact_lines
