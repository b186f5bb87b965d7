-- uses: tick_candles
SELECT tick_candles.*, CASE WHEN stored.symbol IS NULL THEN 'inserted' ELSE 'replaced' END AS action
FROM tick_candles
LEFT JOIN stored_candles AS stored USING (symbol, window_start)
