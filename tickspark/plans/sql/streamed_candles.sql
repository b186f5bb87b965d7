-- uses: valid_trades
SELECT symbol, window_start,
    first(price ORDER BY trade_time, topic_partition, topic_offset) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY trade_time, topic_partition, topic_offset) AS close_price,
    sum(quantity) AS volume,
    count(*) AS trade_count
FROM valid_trades
GROUP BY symbol, window_start
