SELECT symbol, date_trunc('hour', window_start) AS hour_start,
    first(open_price ORDER BY window_start) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY window_start) AS close_price,
    sum(volume) AS volume
FROM stored_candles
GROUP BY symbol, hour_start
