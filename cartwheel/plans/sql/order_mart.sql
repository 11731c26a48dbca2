SELECT * FROM order_mart
