SELECT price.id AS price_id, volume.id AS volume_id, price.symbol,
    greatest(price.detected_at, volume.detected_at) AS confirmed_at,
    price.z_score AS price_z, volume.z_score AS volume_z,
    coalesce(price.ohlcv_ref = volume.ohlcv_ref, false) AS same_candle
FROM anomaly_log AS price
JOIN anomaly_log AS volume ON volume.symbol = price.symbol
    AND abs(epoch_us(volume.detected_at) - epoch_us(price.detected_at)) <= 120000000
WHERE price.anomaly_type = 'price' AND volume.anomaly_type = 'volume'
