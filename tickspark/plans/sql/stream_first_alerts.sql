-- uses: stream_anomalies_to_alerts
SELECT * FROM stream_anomalies_to_alerts
QUALIFY row_number() OVER (PARTITION BY symbol, ohlcv_ref, anomaly_type ORDER BY batch_day) = 1
