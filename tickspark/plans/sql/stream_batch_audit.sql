-- uses: decoded_messages, valid_trades
WITH days AS (
    SELECT appended_at::DATE AS batch_day, count(*) AS message_count, count(reject_reason) AS rejected
    FROM decoded_messages
    GROUP BY 1
), written AS (
    SELECT batch_day, count(DISTINCT (symbol, window_start)) AS candles FROM valid_trades GROUP BY 1
), inserted AS (
    SELECT batch_day, count(*) AS candles
    FROM (
        SELECT min(batch_day) AS batch_day
        FROM valid_trades ANTI JOIN stored_candles USING (symbol, window_start)
        GROUP BY symbol, window_start
    )
    GROUP BY 1
)
SELECT batch_day, message_count, rejected,
    coalesce(written.candles, 0) AS candles_written,
    coalesce(inserted.candles, 0) AS candles_inserted,
    ((SELECT count(*) FROM stored_candles) + sum(coalesce(inserted.candles, 0)) OVER (ORDER BY batch_day))::BIGINT
        AS table_rows
FROM days
LEFT JOIN written USING (batch_day)
LEFT JOIN inserted USING (batch_day)
