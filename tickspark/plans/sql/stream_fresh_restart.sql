-- uses: valid_trades
SELECT symbol, window_start,
    first(price ORDER BY trade_time, topic_partition, topic_offset) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY trade_time, topic_partition, topic_offset) AS close_price,
    sum(quantity) AS volume,
    last_run
FROM (
    SELECT *, CASE WHEN 2 * topic_offset::HUGEINT <= lowest::HUGEINT + highest THEN 1 ELSE 2 END AS last_run
    FROM valid_trades
    JOIN (
        SELECT topic_partition, min(topic_offset) AS lowest, max(topic_offset) AS highest FROM trade_messages GROUP BY 1
    ) USING (topic_partition)
)
GROUP BY symbol, window_start, last_run
QUALIFY last_run = max(last_run) OVER (PARTITION BY symbol, window_start)
