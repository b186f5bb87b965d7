SELECT id,
    concat_ws(
        chr(10),
        'Symbol: ' || symbol,
        'Anomaly Type: ' || anomaly_type,
        'Z-Score: ' || round(z_score, 6)::VARCHAR,
        'Window Start: ' || strftime(ohlcv_ref AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
    ) AS content
FROM anomaly_log
WHERE symbol IS NOT NULL AND anomaly_type IS NOT NULL AND z_score IS NOT NULL AND ohlcv_ref IS NOT NULL
