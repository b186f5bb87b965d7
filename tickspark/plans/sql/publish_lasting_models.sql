-- uses: upsert_candle_updates
WITH candles AS (
    SELECT symbol, window_start::DATE AS report_day, count(DISTINCT date_trunc('hour', window_start)) AS hour_count,
        first(open_price ORDER BY window_start) AS open_price,
        max(high_price) AS high_price,
        min(low_price) AS low_price,
        last(close_price ORDER BY window_start) AS close_price,
        sum(volume) AS volume
    FROM upsert_candle_updates
    GROUP BY ALL
), anomalies AS (
    SELECT symbol, detected_at::DATE AS report_day, count(*) AS anomaly_count, max(abs(z_score)) AS max_z_score
    FROM anomaly_log
    GROUP BY ALL
)
SELECT symbol, report_day, coalesce(hour_count, 0) AS hour_count, open_price, high_price, low_price, close_price,
    volume, coalesce(anomaly_count, 0) AS anomaly_count, max_z_score
FROM candles FULL JOIN anomalies USING (symbol, report_day)
