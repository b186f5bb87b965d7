WITH closed AS (
    SELECT *, lead(window_start) OVER (PARTITION BY symbol ORDER BY window_start) AS next_start
    FROM stored_candles
    WHERE close_price IS NOT NULL
)
SELECT symbol, window_start, open_price, high_price, low_price, close_price, volume::DECIMAL(38, 8) AS volume,
    0 AS minutes_carried
FROM closed
UNION ALL
SELECT symbol, window_start + to_minutes(step), close_price, close_price, close_price, close_price, 0, step::INTEGER
FROM closed, range(1, 61) AS steps(step)
WHERE window_start + to_minutes(step) < next_start
