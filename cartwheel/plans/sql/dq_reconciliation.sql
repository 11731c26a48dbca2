SELECT 'customers' AS entity, (SELECT count(*) FROM conv_customers) AS feed_rows,
               (SELECT count(*) FROM conv_customers WHERE len(_failed) > 0) AS skipped_on_load,
               (SELECT count(*) FROM raw_customers) - (SELECT count(*) FROM surv_customers) AS superseded,
               (SELECT count(*) FROM surv_customers) - (SELECT count(*) FROM val_customers) AS failed_rules,
               (SELECT count(*) FROM val_customers) AS accepted UNION ALL 
        SELECT 'products' AS entity, (SELECT count(*) FROM conv_products) AS feed_rows,
               (SELECT count(*) FROM conv_products WHERE len(_failed) > 0) AS skipped_on_load,
               (SELECT count(*) FROM raw_products) - (SELECT count(*) FROM surv_products) AS superseded,
               (SELECT count(*) FROM surv_products) - (SELECT count(*) FROM val_products) AS failed_rules,
               (SELECT count(*) FROM val_products) AS accepted UNION ALL 
        SELECT 'orders' AS entity, (SELECT count(*) FROM conv_orders) AS feed_rows,
               (SELECT count(*) FROM conv_orders WHERE len(_failed) > 0) AS skipped_on_load,
               (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM surv_orders) AS superseded,
               (SELECT count(*) FROM surv_orders) - (SELECT count(*) FROM val_orders) AS failed_rules,
               (SELECT count(*) FROM val_orders) AS accepted UNION ALL 
        SELECT 'order_items' AS entity, (SELECT count(*) FROM conv_order_items) AS feed_rows,
               (SELECT count(*) FROM conv_order_items WHERE len(_failed) > 0) AS skipped_on_load,
               (SELECT count(*) FROM raw_order_items) - (SELECT count(*) FROM surv_order_items) AS superseded,
               (SELECT count(*) FROM surv_order_items) - (SELECT count(*) FROM val_order_items) AS failed_rules,
               (SELECT count(*) FROM val_order_items) AS accepted UNION ALL 
        SELECT 'user_activity' AS entity, (SELECT count(*) FROM conv_user_activity) AS feed_rows,
               (SELECT count(*) FROM conv_user_activity WHERE len(_failed) > 0) AS skipped_on_load,
               (SELECT count(*) FROM raw_user_activity) - (SELECT count(*) FROM surv_user_activity) AS superseded,
               (SELECT count(*) FROM surv_user_activity) - (SELECT count(*) FROM val_user_activity) AS failed_rules,
               (SELECT count(*) FROM val_user_activity) AS accepted
