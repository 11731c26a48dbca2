SELECT * FROM popular_products
