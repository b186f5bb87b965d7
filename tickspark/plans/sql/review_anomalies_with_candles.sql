-- uses: upsert_candle_updates
SELECT id, logged.symbol, detected_at, anomaly_type, z_score, ohlcv_ref,
    CASE
        WHEN logged.symbol IS NULL OR ohlcv_ref IS NULL THEN 'no_reference'
        WHEN window_start IS NULL THEN 'no_candle'
        ELSE 'found'
    END AS status,
    open_price, high_price, low_price, close_price, volume
FROM anomaly_log AS logged
LEFT JOIN upsert_candle_updates AS candle ON candle.symbol = logged.symbol AND window_start = ohlcv_ref
