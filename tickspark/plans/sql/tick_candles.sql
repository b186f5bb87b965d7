-- uses: complete_ticks
SELECT symbol, window_start,
    first(price ORDER BY trade_timestamp, id) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY trade_timestamp, id) AS close_price,
    sum(quantity) AS volume,
    count(*) AS trade_count
FROM complete_ticks
GROUP BY symbol, window_start
