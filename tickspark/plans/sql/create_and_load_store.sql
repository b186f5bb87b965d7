SELECT 'raw_ticks' AS table_name, column_name, (SELECT count(*) FROM raw_ticks) AS row_count, null_count
FROM (SELECT count(*) - count(COLUMNS(*)) FROM raw_ticks) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'ohlcv_1m' AS table_name, column_name, (SELECT count(*) FROM stored_candles) AS row_count, null_count
FROM (SELECT count(*) - count(COLUMNS(*)) FROM stored_candles) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
UNION ALL
SELECT 'anomalies' AS table_name, column_name, (SELECT count(*) FROM anomaly_log) AS row_count, null_count
FROM (SELECT count(*) - count(COLUMNS(*)) FROM anomaly_log) UNPIVOT (null_count FOR column_name IN (COLUMNS(*)))
