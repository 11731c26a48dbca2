WITH members AS (
          SELECT customer_id, CAST(date_trunc('month', signup_date) AS DATE) AS cohort_month
          FROM customer_mart WHERE signup_date IS NOT NULL),
        sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM members GROUP BY 1),
        active AS (
          SELECT m.cohort_month, m.customer_id,
                 CAST((year(o.order_date) * 12 + month(o.order_date))
                      - (year(m.cohort_month) * 12 + month(m.cohort_month)) AS INTEGER) AS month_offset
          FROM members m JOIN order_mart o ON o.customer_id = m.customer_id WHERE o.order_date IS NOT NULL)
        SELECT a.cohort_month, a.month_offset, s.cohort_size, count(DISTINCT a.customer_id) AS active_customers,
               count(DISTINCT a.customer_id) / s.cohort_size AS retention
        FROM active a JOIN sizes s USING (cohort_month)
        WHERE a.month_offset >= 0
        GROUP BY a.cohort_month, a.month_offset, s.cohort_size
