-- uses: streamed_candles
SELECT * FROM streamed_candles
