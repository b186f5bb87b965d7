-- uses: streamed_candles, valid_trades
SELECT streamed_candles.* EXCLUDE (trade_count), seeded_trades, trade_count - seeded_trades AS streamed_trades
FROM streamed_candles
JOIN (
    SELECT symbol, window_start, count(*) FILTER (2 * topic_offset::HUGEINT <= both_ends) AS seeded_trades
    FROM valid_trades
    JOIN (
        SELECT topic_partition, min(topic_offset)::HUGEINT + max(topic_offset) AS both_ends
        FROM trade_messages GROUP BY topic_partition
    ) USING (topic_partition)
    GROUP BY symbol, window_start
) USING (symbol, window_start)
