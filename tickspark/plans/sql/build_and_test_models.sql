-- uses: build_hourly_candles, build_anomaly_summary
SELECT *, failures = 0 AS passed
FROM (
    SELECT 'ohlcv_1h', 'symbol', count(*), count(*) - count(symbol) FROM build_hourly_candles
    UNION ALL SELECT 'ohlcv_1h', 'hour_start', count(*), count(*) - count(hour_start) FROM build_hourly_candles
    UNION ALL SELECT 'anomaly_summary', 'symbol', count(*), count(*) - count(symbol) FROM build_anomaly_summary
    UNION ALL SELECT 'anomaly_summary', 'day', count(*), count(*) - count(day) FROM build_anomaly_summary
) AS tests(model, column_name, row_count, failures)
