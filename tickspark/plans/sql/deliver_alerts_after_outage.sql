-- uses: deliver_alerts
WITH queued AS (
    SELECT * FROM anomaly_log JOIN deliver_alerts USING (id)
), stale AS (
    SELECT * FROM queued
    WHERE epoch_us(detected_at) < (SELECT epoch_us(max(detected_at)) FROM queued) - 3600000000
    QUALIFY count(*) OVER (PARTITION BY symbol) > 1
)
SELECT max(id) AS id, count(*) AS alert_count,
    concat_ws(
        chr(10),
        'Symbol: ' || symbol,
        format(
            'Missed Alerts: {} ({} price, {} volume)',
            count(*), count(*) FILTER (anomaly_type = 'price'), count(*) FILTER (anomaly_type = 'volume')
        ),
        'Strongest Z-Score: ' || round(last(z_score ORDER BY abs(z_score), z_score), 6)::VARCHAR,
        'First Window: ' || strftime(min(ohlcv_ref) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S'),
        'Last Window: ' || strftime(max(ohlcv_ref) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S')
    ) AS content
FROM stale
GROUP BY symbol
UNION ALL
SELECT id, 1, content FROM queued ANTI JOIN stale USING (id)
