SELECT sink, table_name, symbol, count(*) AS row_count, sum(amount) AS value_sum, max(instant) AS latest_at
FROM (
    SELECT 'ohlcv_1m' AS table_name, symbol, volume AS amount, window_start AS instant FROM stored_candles
    UNION ALL
    SELECT 'anomalies', symbol, z_score, detected_at FROM anomaly_log
), (VALUES ('parquet'), ('json')) AS sinks(sink)
GROUP BY sink, table_name, symbol
