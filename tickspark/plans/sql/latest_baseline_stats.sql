-- uses: rolling_zscores
SELECT symbol, anomaly_type, candle_count, mean, deviation,
    CASE WHEN candle_count < 5 THEN 'warming_up' WHEN deviation = 0 THEN 'flat' ELSE 'armed' END AS status,
    z_score AS latest_z
FROM rolling_zscores
QUALIFY window_start = max(window_start) OVER (PARTITION BY symbol)
