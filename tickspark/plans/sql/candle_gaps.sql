WITH gaps AS (
    SELECT symbol, lag(window_start) OVER (PARTITION BY symbol ORDER BY window_start) + INTERVAL 1 MINUTE AS gap_start,
        window_start AS gap_end
    FROM stored_candles
    QUALIFY gap_start < gap_end
)
SELECT symbol, gap_start, gap_end,
    ceil((epoch_us(gap_end) - epoch_us(gap_start)) / 6e7)::BIGINT AS missing_minutes,
    count(window_start) AS market_minutes,
    market_minutes = 0 AS feed_outage
FROM gaps
LEFT JOIN (SELECT DISTINCT window_start FROM stored_candles) ON window_start >= gap_start AND window_start < gap_end
GROUP BY symbol, gap_start, gap_end
