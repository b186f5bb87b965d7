-- uses: decoded_messages
-- One batch per day of arrival, with the watermark that the batches before it give at two minutes of lateness.
SELECT appended_at::DATE AS batch_day, count(*) AS message_count,
    min(trade_time) FILTER (reject_reason IS NULL) AS oldest_trade_at,
    max(trade_time) FILTER (reject_reason IS NULL) AS newest_trade_at,
    max(newest_trade_at) OVER (ORDER BY batch_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - INTERVAL 2 MINUTES AS watermark
FROM decoded_messages
GROUP BY batch_day
