-- uses: daily_watermarks, valid_trades
SELECT *, (
    SELECT count(DISTINCT (symbol, window_start)) FROM valid_trades AS trade
    WHERE trade.batch_day <= batch.batch_day AND coalesce(window_start + INTERVAL 1 MINUTE > watermark, true)
) AS held_candles
FROM daily_watermarks AS batch
