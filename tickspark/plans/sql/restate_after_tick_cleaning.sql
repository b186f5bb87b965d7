-- uses: complete_ticks
WITH distinct_ticks AS (
    SELECT * FROM complete_ticks
    WHERE price > 0 AND quantity > 0
    QUALIFY id = min(id) OVER (PARTITION BY symbol, price, quantity, trade_timestamp)
), cleaned AS (
    SELECT * FROM distinct_ticks
    WINDOW tape AS (PARTITION BY symbol ORDER BY trade_timestamp, id)
    QUALIFY (
        price > 1.05 * lag(price) OVER tape AND price > 1.05 * lead(price) OVER tape
        OR price < 0.95 * lag(price) OVER tape AND price < 0.95 * lead(price) OVER tape
    ) IS NOT TRUE
), metrics AS (
    SELECT is_cleaned, symbol, window_start, unnest(['price', 'volume']) AS anomaly_type,
        unnest([last(price ORDER BY trade_timestamp, id), sum(quantity)]) AS amount
    FROM (SELECT false AS is_cleaned, * FROM complete_ticks UNION ALL SELECT true, * FROM cleaned)
    GROUP BY is_cleaned, symbol, window_start
), scores AS (
    SELECT *,
        CASE WHEN count(*) OVER baseline >= 5 AND min(amount) OVER baseline < max(amount) OVER baseline
            THEN (amount::DOUBLE - avg(amount) OVER baseline) / stddev_pop(amount) OVER baseline END AS z
    FROM metrics
    WINDOW baseline AS (PARTITION BY is_cleaned, symbol, anomaly_type ORDER BY window_start ROWS 19 PRECEDING)
)
SELECT symbol, window_start AS ohlcv_ref, anomaly_type,
    max(z) FILTER (NOT is_cleaned) AS z_before, max(z) FILTER (is_cleaned) AS z_after,
    CASE
        WHEN round(abs(z_before), 6) > 2 AND round(abs(z_after), 6) > 2 THEN 'upheld'
        WHEN round(abs(z_before), 6) > 2 THEN 'retracted'
        WHEN round(abs(z_after), 6) > 2 THEN 'added'
    END AS status
FROM scores
GROUP BY symbol, window_start, anomaly_type
HAVING status IS NOT NULL
