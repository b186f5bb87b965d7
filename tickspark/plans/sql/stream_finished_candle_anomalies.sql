-- uses: complete_ticks
WITH in_time AS (
    SELECT *, max(trade_timestamp) OVER (PARTITION BY symbol) AS newest
    FROM complete_ticks
    QUALIFY max(trade_timestamp) OVER (PARTITION BY symbol ORDER BY id) < window_start + INTERVAL 3 MINUTES
), finished AS (
    SELECT symbol, window_start, last(price ORDER BY trade_timestamp, id) AS close_price, sum(quantity) AS volume
    FROM in_time
    WHERE newest >= window_start + INTERVAL 3 MINUTES
    GROUP BY symbol, window_start
)
SELECT symbol, window_start AS ohlcv_ref, anomaly_type,
    CASE WHEN count(*) OVER baseline >= 5 AND min(held) OVER baseline < max(held) OVER baseline
        THEN (held::DOUBLE - avg(held) OVER baseline) / stddev_pop(held) OVER baseline
    END AS z_score
FROM (SELECT *, CASE anomaly_type WHEN 'price' THEN close_price ELSE volume END AS held FROM finished,
    (VALUES ('price'), ('volume')) AS kinds(anomaly_type))
WINDOW baseline AS (PARTITION BY symbol, anomaly_type ORDER BY window_start ROWS 19 PRECEDING)
QUALIFY round(abs(z_score), 6) > 2
