SELECT 'orders.customer_id' AS edge, order_id AS child_key, customer_id AS missing_key FROM val_orders
          WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM val_customers)
        UNION ALL
        SELECT 'order_items.order_id', order_item_id, order_id FROM val_order_items
          WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM val_orders)
        UNION ALL
        SELECT 'order_items.product_id', order_item_id, product_id FROM val_order_items
          WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM val_products)
        UNION ALL
        SELECT 'user_activity.customer_id', activity_id, customer_id FROM val_user_activity
          WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM val_customers)
