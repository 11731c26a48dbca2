SELECT * FROM val_order_items
