-- uses: streamed_candles
SELECT symbol, window_start, open_price, high_price, low_price, close_price, volume FROM streamed_candles
UNION ALL
SELECT symbol, window_start, open_price, high_price, low_price, close_price, volume
FROM stored_candles ANTI JOIN streamed_candles USING (symbol, window_start)
