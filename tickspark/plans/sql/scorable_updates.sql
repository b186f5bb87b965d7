SELECT DISTINCT batch_id, batch_time, symbol, window_start, close_price, volume
FROM candle_updates
WHERE symbol IS NOT NULL AND close_price IS NOT NULL AND volume IS NOT NULL
