SELECT anomaly_type, CAST(sum(anomaly_indicator) AS BIGINT) AS hits,
               count(DISTINCT business_key) AS distinct_keys, max(metric_value) AS max_metric
        FROM anomaly_mart GROUP BY 1
