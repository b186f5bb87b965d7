-- Two rows per stored candle that has a close and a volume.
SELECT symbol, window_start, anomaly_type, CASE anomaly_type WHEN 'price'
    THEN close_price ELSE volume END AS metric_value
FROM stored_candles, (VALUES ('price'), ('volume')) AS kinds(anomaly_type)
WHERE close_price IS NOT NULL AND volume IS NOT NULL
