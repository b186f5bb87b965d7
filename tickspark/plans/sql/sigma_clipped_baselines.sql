WITH RECURSIVE passes AS (
    SELECT symbol, window_start::DATE AS trade_day, count(*) AS candle_count, 0 AS rounds, list(volume::DOUBLE) AS kept
    FROM stored_candles
    WHERE volume IS NOT NULL
    GROUP BY 1, 2
    UNION ALL
    SELECT symbol, trade_day, candle_count, rounds + 1, remaining
    FROM (
        SELECT *,
            list_avg(kept) AS mean,
            list_stddev_pop(kept) AS deviation,
            list_filter(kept, lambda volume: round(abs(volume - mean) / deviation, 6) <= 3) AS remaining
        FROM passes
        WHERE list_min(kept) < list_max(kept)
    )
    WHERE len(remaining) < len(kept)
)
SELECT symbol, trade_day, candle_count, len(kept) AS kept_count, rounds, list_avg(kept) AS mean,
    CASE WHEN list_min(kept) < list_max(kept) THEN list_stddev_pop(kept) ELSE 0 END AS deviation
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol, trade_day)
