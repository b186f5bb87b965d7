-- uses: rolling_zscores, flagged_candles
SELECT symbol, ohlcv_ref, anomaly_type, z_score, logged IS NOT NULL AS already_logged
FROM (SELECT *, window_start AS ohlcv_ref FROM rolling_zscores WHERE round(abs(z_score), 6) > 2)
LEFT JOIN (SELECT *, true AS logged FROM flagged_candles) USING (symbol, anomaly_type, ohlcv_ref)
