SELECT * FROM top_orders
