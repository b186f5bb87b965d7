SELECT symbol, window_start, hour_start,
    (row_number() OVER (PARTITION BY symbol, hour_start ORDER BY window_start))::INTEGER AS from_start,
    (row_number() OVER (PARTITION BY symbol, hour_start ORDER BY window_start DESC))::INTEGER AS from_end,
    open_price, close_price
FROM (SELECT *, date_trunc('hour', window_start) AS hour_start FROM stored_candles)
