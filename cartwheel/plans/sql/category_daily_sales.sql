SELECT p.category, f.order_date, CAST(sum(f.quantity) AS BIGINT) AS units,
               count(DISTINCT f.order_id) AS orders, CAST(sum(f.total_amount) AS DECIMAL(38,0)) AS revenue
        FROM fact f JOIN dim_products p ON p.product_sk = f.product_sk
        GROUP BY 1, 2
