SELECT * FROM val_products
