SELECT * FROM sales_insights
