WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol, anomaly_type ORDER BY detected_at, id) AS position
    FROM anomaly_log
    WHERE symbol IS NOT NULL AND anomaly_type IS NOT NULL
), successors AS MATERIALIZED (
    SELECT *,
        min(position) OVER (
            PARTITION BY symbol, anomaly_type ORDER BY epoch_us(detected_at) RANGE BETWEEN 300000000 FOLLOWING
                AND UNBOUNDED FOLLOWING
        ) AS next_sent
    FROM numbered
), sent AS (
    SELECT *, 0::BIGINT AS held_back FROM successors WHERE position = 1
    UNION ALL
    SELECT later.*, later.position - sent.position - 1
    FROM sent
    JOIN successors AS later ON later.symbol = sent.symbol AND later.anomaly_type = sent.anomaly_type
        AND later.position = sent.next_sent
)
SELECT id, symbol, anomaly_type, detected_at, z_score, held_back FROM sent
