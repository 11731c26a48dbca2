SELECT * FROM val_customers
