-- uses: decoded_messages
SELECT topic_partition, topic_offset, appended_at, symbol, price, quantity, millis, trade_time,
    date_trunc('minute', trade_time) AS window_start, appended_at::DATE AS batch_day
FROM decoded_messages
WHERE reject_reason IS NULL
