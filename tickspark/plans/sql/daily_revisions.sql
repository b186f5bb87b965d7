-- uses: valid_trades
-- Each candle as it stands after every day of arrival that touches it.
SELECT touched.batch_day, symbol, window_start,
    first(price ORDER BY trade_time, topic_partition, topic_offset) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY trade_time, topic_partition, topic_offset) AS close_price,
    sum(quantity) AS volume
FROM (SELECT DISTINCT batch_day, symbol, window_start FROM valid_trades) AS touched
JOIN valid_trades AS trade USING (symbol, window_start)
WHERE trade.batch_day <= touched.batch_day
GROUP BY touched.batch_day, symbol, window_start
