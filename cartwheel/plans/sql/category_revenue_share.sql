SELECT year, category, revenue, revenue / sum(revenue) OVER (PARTITION BY year) AS share FROM (
          SELECT CAST(year(f.order_date) AS INTEGER) AS year, p.category, sum(f.amount) AS revenue
          FROM (SELECT *, CAST(order_total AS DOUBLE) * quantity
                          / sum(quantity) OVER (PARTITION BY order_id) AS amount FROM fact_lines) f
          JOIN dim_products p ON p.product_sk = f.product_sk
          WHERE f.quantity IS NOT NULL AND f.order_date IS NOT NULL
          GROUP BY 1, 2)
