SELECT symbol, anomaly_type, ohlcv_ref,
    count(*) AS detection_count,
    first(id ORDER BY detected_at, id) AS first_id,
    min(detected_at) AS first_detected_at,
    first(z_score ORDER BY detected_at, id) AS first_z,
    last(z_score ORDER BY detected_at, id) AS last_z,
    max(abs(z_score)) AS peak_z,
    floor((epoch_us(min(detected_at)) - epoch_us(ohlcv_ref)) / 1e6)::BIGINT AS delay_seconds
FROM anomaly_log
WHERE symbol IS NOT NULL AND anomaly_type IS NOT NULL AND ohlcv_ref IS NOT NULL
GROUP BY symbol, anomaly_type, ohlcv_ref
