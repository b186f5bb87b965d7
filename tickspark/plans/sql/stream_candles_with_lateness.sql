-- uses: daily_watermarks, valid_trades
-- A batch drops the trades of minutes that the watermark of the batch before it has passed.
WITH counted AS (
    SELECT symbol, window_start,
        first(price ORDER BY trade_time, topic_partition, topic_offset) AS open_price,
        max(price) AS high_price,
        min(price) AS low_price,
        last(price ORDER BY trade_time, topic_partition, topic_offset) AS close_price,
        sum(quantity) AS volume,
        count(*) AS trade_count
    FROM valid_trades
    JOIN (SELECT batch_day, lag(watermark) OVER (ORDER BY batch_day) AS closed FROM daily_watermarks) USING (batch_day)
    WHERE coalesce(window_start + INTERVAL 1 MINUTE > closed, true)
    GROUP BY symbol, window_start
)
SELECT * FROM counted
UNION ALL BY NAME
SELECT * FROM stored_candles ANTI JOIN counted USING (symbol, window_start)
