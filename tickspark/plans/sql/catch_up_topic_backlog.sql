-- uses: decoded_messages
-- Messages are taken by how far they lie into their partition's offsets, a quarter of all per batch.
WITH placed AS (
    SELECT *, (topic_offset::DOUBLE - min(topic_offset::DOUBLE) OVER own)
        / (max(topic_offset::DOUBLE) OVER own - min(topic_offset::DOUBLE) OVER own + 1) AS share
    FROM decoded_messages
    WINDOW own AS (PARTITION BY topic_partition)
), batched AS (
    SELECT *, date_trunc('minute', trade_time) AS window_start,
        (row_number() OVER (ORDER BY share, topic_partition, topic_offset) - 1) // ((count(*) OVER () + 3) // 4) + 1
            AS batch_number
    FROM placed
), streamed AS (
    SELECT batch.batch_number, symbol, window_start, sum(quantity) AS volume
    FROM (SELECT DISTINCT batch_number FROM batched) AS batch
    JOIN batched ON batched.batch_number <= batch.batch_number AND reject_reason IS NULL
    GROUP BY ALL
), totals AS (
    SELECT batch_number, count(*) AS table_rows, coalesce(sum(volume), 0) AS table_volume
    FROM (
        SELECT batch_number, volume FROM streamed
        UNION ALL
        SELECT batch_number, volume
        FROM (FROM stored_candles, (SELECT DISTINCT batch_number FROM batched))
        ANTI JOIN streamed USING (batch_number, symbol, window_start)
    )
    GROUP BY batch_number
)
SELECT batch_number, topic_partition, min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
    count(*) AS message_count, count(reject_reason) AS rejected,
    coalesce(any_value(table_rows), 0) AS table_rows, coalesce(any_value(table_volume), 0) AS table_volume
FROM batched LEFT JOIN totals USING (batch_number)
GROUP BY batch_number, topic_partition
