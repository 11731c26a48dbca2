SELECT * FROM anomaly_mart
