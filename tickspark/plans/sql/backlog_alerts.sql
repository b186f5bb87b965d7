-- uses: metric_values, latest_baseline_stats
SELECT symbol, window_start AS ohlcv_ref, anomaly_type, (metric_value::DOUBLE - mean) / deviation AS z_score
FROM metric_values
JOIN latest_baseline_stats USING (symbol, anomaly_type)
WHERE status = 'armed' AND round(abs(z_score), 6) > 2
