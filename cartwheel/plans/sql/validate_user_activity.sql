SELECT * FROM val_user_activity
