SELECT ohlcv_ref::DATE AS trade_day, anomaly_type,
    (row_number() OVER (PARTITION BY ohlcv_ref::DATE, anomaly_type ORDER BY symbol_count DESC, ohlcv_ref))::INTEGER
        AS place,
    ohlcv_ref, symbol_count, up_count, down_count
FROM (
    SELECT anomaly_type, ohlcv_ref, count(DISTINCT symbol) AS symbol_count,
        count(DISTINCT symbol) FILTER (z_score > 0) AS up_count,
        count(DISTINCT symbol) FILTER (z_score < 0) AS down_count
    FROM anomaly_log
    WHERE symbol IS NOT NULL AND anomaly_type IS NOT NULL AND ohlcv_ref IS NOT NULL
    GROUP BY anomaly_type, ohlcv_ref
)
WHERE symbol_count >= 2
QUALIFY place <= 10
