SELECT * FROM raw_user_activity
