-- uses: valid_trades
SELECT topic_partition, topic_offset, symbol, price, quantity, trade_time AS trade_timestamp,
    trade_time::DATE AS trade_day
FROM valid_trades
