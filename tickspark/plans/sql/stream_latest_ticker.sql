-- uses: complete_ticks
SELECT symbol,
    max(trade_timestamp) AS last_at,
    last(price ORDER BY trade_timestamp, id) AS last_price,
    last(quantity ORDER BY trade_timestamp, id) AS last_quantity,
    first(price ORDER BY trade_timestamp, id) AS day_open,
    max(price) AS day_high, min(price) AS day_low, sum(quantity) AS day_volume, count(*) AS day_trades
FROM complete_ticks
GROUP BY symbol, trade_day
QUALIFY trade_day = max(trade_day) OVER (PARTITION BY symbol)
