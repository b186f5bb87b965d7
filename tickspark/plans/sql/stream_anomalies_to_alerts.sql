-- uses: daily_revisions
WITH versions AS (
    SELECT batch_day, symbol, window_start, close_price, volume FROM daily_revisions
    UNION ALL
    SELECT NULL, symbol, window_start, close_price, volume
    FROM stored_candles
    WHERE close_price IS NOT NULL AND volume IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC) <= 20
), validity AS (
    SELECT *, lead(batch_day) OVER (PARTITION BY symbol, window_start ORDER BY batch_day NULLS FIRST) AS replaced_by
    FROM versions
), newest AS (
    SELECT batch.batch_day, batch.symbol, close_price, volume
    FROM (SELECT DISTINCT batch_day, symbol FROM daily_revisions) AS batch
    JOIN validity ON validity.symbol = batch.symbol
        AND coalesce(validity.batch_day <= batch.batch_day, true) AND coalesce(replaced_by > batch.batch_day, true)
    QUALIFY row_number() OVER (PARTITION BY batch.batch_day, batch.symbol ORDER BY window_start DESC) <= 20
), baselines AS (
    SELECT batch_day, symbol, anomaly_type, avg(held) AS mean, stddev_pop(held) AS deviation
    FROM (SELECT *, CASE anomaly_type WHEN 'price' THEN close_price ELSE volume END AS held FROM newest,
        (VALUES ('price'), ('volume')) AS kinds(anomaly_type))
    GROUP BY batch_day, symbol, anomaly_type
    HAVING count(*) >= 5 AND min(held) < max(held)
)
SELECT batch_day, symbol, window_start AS ohlcv_ref, anomaly_type,
    ((CASE anomaly_type WHEN 'price' THEN close_price ELSE volume END)::DOUBLE - mean) / deviation AS z_score
FROM daily_revisions
JOIN baselines USING (batch_day, symbol)
WHERE round(abs(z_score), 6) > 2
