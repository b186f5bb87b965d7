-- uses: complete_ticks
WITH marked AS (
    SELECT *, coalesce(trade_timestamp > lag(trade_timestamp) OVER tape + INTERVAL 2 SECONDS, true) AS opens
    FROM complete_ticks
    WINDOW tape AS (PARTITION BY symbol ORDER BY trade_timestamp, id)
)
SELECT symbol, min(trade_timestamp) AS first_at, max(trade_timestamp) AS last_at, count(*) AS trade_count,
    max(price) AS high_price, min(price) AS low_price, sum(quantity) AS volume
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY symbol ORDER BY trade_timestamp, id) AS run FROM marked)
GROUP BY symbol, run
HAVING count(*) >= 5
