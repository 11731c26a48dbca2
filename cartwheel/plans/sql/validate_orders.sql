SELECT * FROM val_orders
