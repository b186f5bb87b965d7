SELECT symbol, window_start,
    count(*) OVER trailing_day AS candle_count,
    max(high_price) OVER trailing_day AS high_24h,
    min(low_price) OVER trailing_day AS low_24h,
    sum(volume) OVER trailing_day AS volume_24h,
    CASE WHEN close_price > 0 AND first_value(open_price) OVER trailing_day > 0
        THEN close_price::DOUBLE / (first_value(open_price) OVER trailing_day)::DOUBLE - 1
    END AS change_24h
FROM stored_candles
WINDOW trailing_day AS (PARTITION BY symbol ORDER BY epoch_us(window_start) RANGE 86399999999 PRECEDING)
