WITH ev AS (
          SELECT customer_id, activity_time, lower(trim(activity_type)) = 'purchase' AS purchase,
                 lag(activity_time) OVER (PARTITION BY customer_id ORDER BY activity_time) AS prev
          FROM val_user_activity WHERE customer_id IS NOT NULL),
        marked AS (
          SELECT *, sum(CASE WHEN prev IS NULL OR activity_time > prev + INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
                      OVER (PARTITION BY customer_id ORDER BY activity_time
                            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
          FROM ev)
        SELECT customer_id, min(activity_time) AS session_start, max(activity_time) AS session_end,
               count(*) AS events, CAST(sum(CASE WHEN purchase THEN 1 ELSE 0 END) AS BIGINT) AS purchases
        FROM marked GROUP BY customer_id, session
