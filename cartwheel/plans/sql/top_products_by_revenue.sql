SELECT CAST(position AS INTEGER) AS position, product_id, product_name, category, total_revenue FROM (
          SELECT *, row_number() OVER (ORDER BY total_revenue DESC NULLS LAST, product_id) AS position
          FROM sales_insights) WHERE position <= 10
