-- uses: metric_values
WITH scores AS (
    SELECT lookback, symbol, anomaly_type,
        CASE WHEN count(*) OVER baseline >= 5 AND min(metric_value) OVER baseline < max(metric_value) OVER baseline
            THEN (metric_value::DOUBLE - avg(metric_value) OVER baseline) / stddev_pop(metric_value) OVER baseline
        END AS z_score
    FROM metric_values, (VALUES (10), (20), (50), (100)) AS lookbacks(lookback)
    WINDOW baseline AS (PARTITION BY lookback, symbol, anomaly_type ORDER BY window_start ROWS lookback - 1 PRECEDING)
)
SELECT lookback, threshold::DECIMAL(3, 1) AS threshold, anomaly_type,
    count(z_score) AS scored,
    count(*) FILTER (round(abs(z_score), 6) > threshold) AS flagged,
    count(DISTINCT symbol) FILTER (round(abs(z_score), 6) > threshold) AS symbols_flagged
FROM (
    FROM (VALUES (10), (20), (50), (100)) AS lookbacks(lookback),
        (VALUES (2.0), (2.5), (3.0), (4.0)) AS thresholds(threshold),
        (VALUES ('price'), ('volume')) AS kinds(anomaly_type)
)
LEFT JOIN scores USING (lookback, anomaly_type)
GROUP BY 1, 2, 3
