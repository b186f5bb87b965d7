WITH volumes AS (
    SELECT *, window_start::DATE AS trade_day, hour(window_start)
        AS clock_hour FROM stored_candles WHERE volume IS NOT NULL
), baselines AS (
    SELECT symbol, trade_day + days_later::INTEGER AS trade_day, clock_hour,
        count(*) AS baseline_count, avg(volume) AS baseline_mean, stddev_pop(volume) AS deviation
    FROM volumes, range(1, 8) AS steps(days_later)
    GROUP BY 1, 2, 3
    HAVING count(*) >= 5 AND min(volume) < max(volume)
)
SELECT symbol, window_start, volume, baseline_count, baseline_mean,
    (volume::DOUBLE - baseline_mean) / deviation AS z_score
FROM volumes
JOIN baselines USING (symbol, trade_day, clock_hour)
WHERE round(abs(z_score), 6) > 2
