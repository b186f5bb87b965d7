-- uses: complete_ticks
SELECT symbol, window_start,
    first(price ORDER BY trade_timestamp, id) AS open_price,
    last(price ORDER BY trade_timestamp, id) AS close_price,
    first(price ORDER BY id) AS arrival_open,
    last(price ORDER BY id) AS arrival_close,
    count(*) AS trade_count,
    count(*) FILTER (trade_timestamp < latest_so_far) AS out_of_order
FROM (SELECT *, max(trade_timestamp) OVER (PARTITION BY symbol, window_start ORDER BY id)
    AS latest_so_far FROM complete_ticks)
GROUP BY symbol, window_start
HAVING open_price <> arrival_open OR close_price <> arrival_close
