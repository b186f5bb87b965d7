-- uses: scorable_updates
WITH versions AS (
    SELECT batch_id, symbol, window_start, close_price, volume FROM scorable_updates
    UNION ALL
    SELECT NULL, symbol, window_start, close_price, volume
    FROM stored_candles
    WHERE close_price IS NOT NULL AND volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) <= 20
), validity AS (
    SELECT *, lead(batch_id) OVER (PARTITION BY symbol, window_start ORDER BY batch_id NULLS FIRST) AS replaced_by
    FROM versions
), newest AS (
    SELECT batch.batch_id, batch.symbol, close_price, volume
    FROM (SELECT DISTINCT batch_id, symbol FROM scorable_updates) AS batch
    JOIN validity ON validity.symbol = batch.symbol
        AND coalesce(validity.batch_id <= batch.batch_id, true) AND coalesce(replaced_by > batch.batch_id, true)
    QUALIFY row_number() OVER (PARTITION BY batch.batch_id, batch.symbol ORDER BY window_start DESC) <= 20
), baselines AS (
    SELECT batch_id, symbol, anomaly_type, avg(held) AS mean, stddev_pop(held) AS deviation
    FROM (SELECT *, CASE anomaly_type WHEN 'price' THEN close_price ELSE volume END AS held FROM newest,
        (VALUES ('price'), ('volume')) AS kinds(anomaly_type))
    GROUP BY batch_id, symbol, anomaly_type
    HAVING count(*) >= 5 AND min(held) < max(held)
)
SELECT batch_id, symbol, window_start AS ohlcv_ref, anomaly_type,
    ((CASE anomaly_type WHEN 'price' THEN close_price ELSE volume END)::DOUBLE - mean) / deviation AS z_score,
    batch_time AS detected_at
FROM scorable_updates
JOIN baselines USING (batch_id, symbol)
WHERE round(abs(z_score), 6) > 2
