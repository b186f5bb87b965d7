-- uses: parsed_frames
SELECT symbol, price_text AS price, quantity_text AS quantity, trade_millis AS timestamp_ms, count(*) AS copies
FROM parsed_frames
WHERE symbol IN (SELECT symbol FROM trading_pairs WHERE subscribed)
    AND price_text IS NOT NULL AND quantity_text IS NOT NULL AND trade_millis IS NOT NULL
GROUP BY symbol, price_text, quantity_text, trade_millis
