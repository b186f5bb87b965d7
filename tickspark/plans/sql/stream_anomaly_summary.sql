SELECT symbol, anomaly_type, date_trunc('day', detected_at) AS day, count(*) AS anomaly_count,
    count(DISTINCT ohlcv_ref) AS candle_count, avg(z_score) AS avg_z_score, max(abs(z_score)) AS max_z_score,
    max(detected_at) AS last_detected_at
FROM anomaly_log
GROUP BY 1, 2, 3
