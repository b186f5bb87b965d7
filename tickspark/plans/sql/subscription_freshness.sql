SELECT symbol,
    max(window_start) AS last_candle_at,
    min(age) // 60000000 AS minutes_behind,
    count(*) FILTER (age < 3600000000) AS candles_last_hour,
    CASE WHEN minutes_behind IS NULL THEN 'never' WHEN minutes_behind > 5 THEN 'stale' ELSE 'fresh' END AS status
FROM trading_pairs
LEFT JOIN (SELECT *, epoch_us(max(window_start) OVER ()) - epoch_us(window_start)
    AS age FROM stored_candles) USING (symbol)
WHERE subscribed
GROUP BY symbol
