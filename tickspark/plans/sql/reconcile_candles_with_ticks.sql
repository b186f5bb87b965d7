-- uses: tick_candles
SELECT symbol, window_start,
    CASE
        WHEN stored.symbol IS NULL THEN 'missing'
        WHEN rebuilt.symbol IS NULL THEN 'unbacked'
        WHEN stored.open_price = rebuilt.open_price AND stored.high_price = rebuilt.high_price
            AND stored.low_price = rebuilt.low_price
            AND stored.close_price = rebuilt.close_price AND stored.volume = rebuilt.volume THEN 'equal'
        ELSE 'differs'
    END AS status,
    (stored.close_price - rebuilt.close_price)::DECIMAL(38, 8) AS close_diff,
    stored.volume - rebuilt.volume AS volume_diff,
    coalesce(trade_count, 0) AS trade_count
FROM stored_candles AS stored
FULL JOIN tick_candles AS rebuilt USING (symbol, window_start)
WHERE window_start BETWEEN (SELECT min(window_start) FROM tick_candles)
    AND (SELECT max(window_start) FROM stored_candles)
