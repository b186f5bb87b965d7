-- uses: upsert_candle_updates
SELECT symbol, date_trunc('hour', window_start) AS hour_start,
    first(open_price ORDER BY window_start) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY window_start) AS close_price,
    sum(volume) AS volume,
    NOT bool_or(was_stored IS NOT NULL) AS is_new
FROM upsert_candle_updates
LEFT JOIN (SELECT symbol, window_start, true AS was_stored FROM stored_candles) USING (symbol, window_start)
GROUP BY symbol, hour_start
HAVING count(last_batch_id) > 0
