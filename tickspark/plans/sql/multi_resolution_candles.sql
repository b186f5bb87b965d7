SELECT symbol, width_minutes, time_bucket(to_minutes(width_minutes), window_start) AS bucket_start,
    first(open_price ORDER BY window_start) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY window_start) AS close_price,
    sum(volume) AS volume,
    count(*) AS candle_count
FROM stored_candles, (VALUES (5), (15), (240), (1440)) AS widths(width_minutes)
GROUP BY symbol, width_minutes, bucket_start
