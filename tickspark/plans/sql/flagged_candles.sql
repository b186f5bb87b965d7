SELECT DISTINCT symbol, anomaly_type, ohlcv_ref
FROM anomaly_log
WHERE symbol IS NOT NULL AND anomaly_type IS NOT NULL AND ohlcv_ref IS NOT NULL
