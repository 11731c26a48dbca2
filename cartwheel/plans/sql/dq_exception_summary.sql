WITH failing AS (
          SELECT * FROM (
            SELECT 'customers' AS t, customer_id AS k, [CASE WHEN customer_id IS NULL THEN 'NULL_CHECK:customer_id' END,
                    CASE WHEN name IS NULL THEN 'NULL_CHECK:name' END] AS f FROM surv_customers
            UNION ALL SELECT 'products', product_id, [CASE WHEN product_id IS NULL THEN 'NULL_CHECK:product_id' END,
                    CASE WHEN NOT coalesce(price > 0, false) THEN 'VALUE_CHECK:price' END] FROM surv_products
            UNION ALL SELECT 'orders', order_id, [CASE WHEN order_id IS NULL THEN 'NULL_CHECK:order_id' END,
                    CASE WHEN NOT coalesce(total_amount >= 0, false) THEN 'VALUE_CHECK:total_amount' END] FROM surv_orders
            UNION ALL SELECT 'order_items', order_item_id,
                    [CASE WHEN NOT coalesce(quantity > 0, false) THEN 'VALUE_CHECK:quantity' END] FROM surv_order_items
            UNION ALL SELECT 'user_activity', activity_id,
                    [CASE WHEN activity_time IS NULL THEN 'NULL_CHECK:activity_time' END] FROM surv_user_activity)),
        rows AS (
          SELECT t, k, split_part(x, ':', 1) AS error_type, split_part(x, ':', 2) AS failed_column
          FROM (SELECT t, k, unnest(f) AS x FROM failing) WHERE x IS NOT NULL
          UNION ALL
          SELECT entity, record_key, 'VALUE_CHECK', unnest(failed_columns) FROM (SELECT 'customers' AS entity, _record_key AS record_key, _failed AS failed_columns FROM conv_customers WHERE len(_failed) > 0 UNION ALL SELECT 'products' AS entity, _record_key AS record_key, _failed AS failed_columns FROM conv_products WHERE len(_failed) > 0 UNION ALL SELECT 'orders' AS entity, _record_key AS record_key, _failed AS failed_columns FROM conv_orders WHERE len(_failed) > 0 UNION ALL SELECT 'order_items' AS entity, _record_key AS record_key, _failed AS failed_columns FROM conv_order_items WHERE len(_failed) > 0 UNION ALL SELECT 'user_activity' AS entity, _record_key AS record_key, _failed AS failed_columns FROM conv_user_activity WHERE len(_failed) > 0)
          UNION ALL
          SELECT 'orders', order_id, 'REFERENCE', 'customer_id' FROM val_orders
            WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM val_customers)
          UNION ALL
          SELECT 'order_items', order_item_id, 'REFERENCE', 'order_id' FROM val_order_items
            WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM val_orders)
          UNION ALL
          SELECT 'order_items', order_item_id, 'REFERENCE', 'product_id' FROM val_order_items
            WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM val_products)
          UNION ALL
          SELECT 'user_activity', activity_id, 'REFERENCE', 'customer_id' FROM val_user_activity
            WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM val_customers))
        SELECT t AS source_table, error_type, failed_column, count(*) AS exceptions, count(DISTINCT k) AS distinct_keys
        FROM rows GROUP BY 1, 2, 3
