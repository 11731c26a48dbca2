SELECT * FROM customer_mart
