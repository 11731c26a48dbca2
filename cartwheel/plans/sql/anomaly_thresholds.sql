SELECT metric, n, mean, stddev, threshold FROM thresholds_final
