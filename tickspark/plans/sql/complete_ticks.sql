SELECT *, date_trunc('minute', trade_timestamp) AS window_start, trade_timestamp::DATE AS trade_day
FROM raw_ticks
WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
