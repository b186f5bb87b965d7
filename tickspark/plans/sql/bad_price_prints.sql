SELECT id, symbol, trade_timestamp, price,
    lag(price) OVER tape AS previous_price,
    lead(price) OVER tape AS next_price,
    CASE
        WHEN price > 1.05 * previous_price AND price > 1.05 * next_price THEN 'up'
        WHEN price < 0.95 * previous_price AND price < 0.95 * next_price THEN 'down'
    END AS direction
FROM raw_ticks
WHERE symbol IS NOT NULL AND price > 0
WINDOW tape AS (PARTITION BY symbol ORDER BY trade_timestamp, id)
QUALIFY direction IS NOT NULL
