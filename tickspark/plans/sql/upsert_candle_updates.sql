SELECT symbol, window_start, open_price, high_price, low_price, close_price, volume::DECIMAL(38, 8) AS volume,
    batch_id AS last_batch_id
FROM (SELECT * FROM candle_updates WHERE symbol IS NOT NULL UNION ALL BY NAME SELECT * FROM stored_candles)
QUALIFY row_number() OVER (PARTITION BY symbol, window_start ORDER BY batch_id DESC NULLS LAST) = 1
