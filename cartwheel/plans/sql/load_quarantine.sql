SELECT 'customers' AS entity, _record_key AS record_key, _failed AS failed_columns, _raw_record AS raw_record, source_file, _load_timestamp AS landed_at FROM conv_customers WHERE len(_failed) > 0 UNION ALL SELECT 'products' AS entity, _record_key AS record_key, _failed AS failed_columns, _raw_record AS raw_record, source_file, _load_timestamp AS landed_at FROM conv_products WHERE len(_failed) > 0 UNION ALL SELECT 'orders' AS entity, _record_key AS record_key, _failed AS failed_columns, _raw_record AS raw_record, source_file, _load_timestamp AS landed_at FROM conv_orders WHERE len(_failed) > 0 UNION ALL SELECT 'order_items' AS entity, _record_key AS record_key, _failed AS failed_columns, _raw_record AS raw_record, source_file, _load_timestamp AS landed_at FROM conv_order_items WHERE len(_failed) > 0 UNION ALL SELECT 'user_activity' AS entity, _record_key AS record_key, _failed AS failed_columns, _raw_record AS raw_record, source_file, _load_timestamp AS landed_at FROM conv_user_activity WHERE len(_failed) > 0
