-- uses: flagged_candles, positive_ticks
SELECT flagged.symbol, ohlcv_ref,
    (row_number() OVER (PARTITION BY flagged.symbol, ohlcv_ref ORDER BY quantity DESC, id))::INTEGER AS place,
    id AS tick_id, price, quantity,
    count(*) OVER event AS trade_count,
    quantity::DOUBLE / (sum(quantity) OVER event)::DOUBLE AS volume_share
FROM flagged_candles AS flagged
JOIN positive_ticks AS tick ON tick.symbol = flagged.symbol
    AND trade_timestamp >= ohlcv_ref AND trade_timestamp < ohlcv_ref + INTERVAL 1 MINUTE
WHERE anomaly_type = 'volume'
WINDOW event AS (PARTITION BY flagged.symbol, ohlcv_ref)
QUALIFY place <= 3
