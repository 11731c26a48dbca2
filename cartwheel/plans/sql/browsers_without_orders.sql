SELECT customer_id, count(*) AS events, max(activity_time) AS last_activity_time
        FROM val_user_activity
        WHERE customer_id IN (SELECT customer_id FROM customer_mart)
          AND customer_id NOT IN (SELECT customer_id FROM val_orders WHERE customer_id IS NOT NULL)
        GROUP BY 1
