WITH marked AS (
    SELECT *, coalesce(ohlcv_ref > lag(ohlcv_ref)
        OVER (PARTITION BY symbol ORDER BY ohlcv_ref, id) + INTERVAL 5 MINUTES, true) AS opens
    FROM anomaly_log
    WHERE symbol IS NOT NULL AND ohlcv_ref IS NOT NULL
)
SELECT symbol, min(ohlcv_ref) AS first_ref, max(ohlcv_ref) AS last_ref,
    count(DISTINCT ohlcv_ref) AS candle_count, count(*) AS detection_count,
    count(*) FILTER (anomaly_type = 'price') > 0 AS has_price,
    count(*) FILTER (anomaly_type = 'volume') > 0 AS has_volume,
    max(abs(z_score)) AS peak_z
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY symbol ORDER BY ohlcv_ref, id) AS episode FROM marked)
GROUP BY symbol, episode
