-- uses: rolling_zscores, flagged_candles
SELECT symbol, anomaly_type,
    count(*) FILTER (logged AND anomalous) AS confirmed,
    count(*) FILTER (logged AND NOT anomalous) AS unconfirmed,
    count(*) FILTER (logged IS NULL AND anomalous) AS missed,
    confirmed / nullif(confirmed + unconfirmed, 0) AS confirmed_share
FROM (SELECT *, window_start AS ohlcv_ref, coalesce(round(abs(z_score), 6) > 2, false)
    AS anomalous FROM rolling_zscores)
LEFT JOIN (SELECT *, true AS logged FROM flagged_candles) USING (symbol, anomaly_type, ohlcv_ref)
GROUP BY symbol, anomaly_type
