SELECT * FROM anomaly_log
