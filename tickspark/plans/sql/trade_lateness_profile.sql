-- uses: valid_trades
SELECT symbol, batch_day AS arrival_day,
    count(*) AS message_count,
    count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay > 120000) AS over_2m_count,
    count(*) FILTER (appended_at >= window_start + INTERVAL 1 MINUTE) AS revising_count,
    list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_delay_ms,
    list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay_ms,
    max(delay) AS max_delay_ms
FROM (SELECT *, epoch_ms(date_trunc('millisecond', appended_at)) - millis AS delay FROM valid_trades)
GROUP BY symbol, batch_day
