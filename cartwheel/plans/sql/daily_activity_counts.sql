SELECT customer_id, CAST(activity_time AS DATE) AS day, lower(trim(activity_type)) AS activity_type,
               count(*) AS events
        FROM val_user_activity GROUP BY 1, 2, 3
