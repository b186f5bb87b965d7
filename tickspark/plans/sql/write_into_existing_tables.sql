-- uses: valid_trades, upsert_candle_updates
-- Only the anomalies omit their time, and ids count from 1 without a gap.
SELECT table_name, symbol, count(*) AS row_count, sum(amount) AS value_sum,
    count(*) FILTER (table_name = 'anomalies') AS defaulted_count,
    CASE WHEN table_name != 'ohlcv_1m' THEN sum(row_count) OVER (PARTITION BY table_name) END::INTEGER AS last_id
FROM (
    SELECT 'raw_ticks' AS table_name, symbol, quantity AS amount FROM raw_ticks
    UNION ALL SELECT 'raw_ticks', symbol, quantity FROM valid_trades
    UNION ALL SELECT 'ohlcv_1m', symbol, volume FROM upsert_candle_updates
    UNION ALL SELECT 'anomalies', symbol, z_score FROM anomaly_log
)
GROUP BY table_name, symbol
