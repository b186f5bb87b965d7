SELECT candle.symbol, candle.window_start, ln(candle.close_price::DOUBLE / earlier.close_price::DOUBLE) AS log_return
FROM stored_candles AS candle
JOIN stored_candles AS earlier ON earlier.symbol = candle.symbol
    AND earlier.window_start + INTERVAL 1 MINUTE = candle.window_start
WHERE candle.close_price > 0 AND earlier.close_price > 0
