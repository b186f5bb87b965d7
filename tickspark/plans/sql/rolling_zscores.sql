-- uses: metric_values
SELECT symbol, window_start, anomaly_type, metric_value,
    (count(*) OVER baseline)::INTEGER AS candle_count,
    avg(metric_value) OVER baseline AS mean,
    CASE WHEN min(metric_value) OVER baseline < max(metric_value) OVER baseline
        THEN stddev_pop(metric_value) OVER baseline ELSE 0
    END AS deviation,
    CASE WHEN candle_count >= 5 AND deviation > 0 THEN (metric_value::DOUBLE - mean) / deviation END AS z_score
FROM metric_values
WINDOW baseline AS (PARTITION BY symbol, anomaly_type ORDER BY window_start ROWS 19 PRECEDING)
