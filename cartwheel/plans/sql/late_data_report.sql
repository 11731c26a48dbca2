SELECT entity, landing_date, count(*) AS rows, count(*) FILTER (WHERE delay > 2) AS late_rows,
               CAST(max(delay) AS INTEGER) AS max_delay_days
        FROM (
          SELECT 'orders' AS entity, CAST(_load_timestamp AS DATE) AS landing_date,
                 date_diff('day', order_date, CAST(_load_timestamp AS DATE)) AS delay
          FROM raw_orders WHERE order_date IS NOT NULL
          UNION ALL
          SELECT 'user_activity', CAST(_load_timestamp AS DATE),
                 date_diff('day', CAST(activity_time AS DATE), CAST(_load_timestamp AS DATE))
          FROM raw_user_activity WHERE activity_time IS NOT NULL)
        GROUP BY 1, 2
