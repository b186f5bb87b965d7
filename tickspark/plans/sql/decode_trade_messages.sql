-- uses: decoded_messages, valid_trades
SELECT topic_partition, topic_offset, trade.symbol, trade.price, trade.quantity, trade.trade_time, reject_reason
FROM decoded_messages
LEFT JOIN valid_trades AS trade USING (topic_partition, topic_offset)
