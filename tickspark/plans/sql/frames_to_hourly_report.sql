-- uses: parsed_frames
WITH candles AS (
    SELECT symbol, date_trunc('minute', trade_time) AS window_start,
        first(price ORDER BY trade_time, frame_id) AS open_price,
        max(price) AS high_price,
        min(price) AS low_price,
        last(price ORDER BY trade_time, frame_id) AS close_price,
        sum(quantity) AS volume
    FROM parsed_frames
    WHERE symbol IN (SELECT symbol FROM trading_pairs WHERE subscribed)
        AND price IS NOT NULL AND quantity IS NOT NULL AND trade_time IS NOT NULL
    GROUP BY 1, 2
), scored AS (
    SELECT *,
        CASE WHEN count(*) OVER baseline >= 5 AND min(close_price) OVER baseline < max(close_price) OVER baseline
            THEN (close_price::DOUBLE - avg(close_price) OVER baseline) / stddev_pop(close_price) OVER baseline
        END AS price_z,
        CASE WHEN count(*) OVER baseline >= 5 AND min(volume) OVER baseline < max(volume) OVER baseline
            THEN (volume::DOUBLE - avg(volume) OVER baseline) / stddev_pop(volume) OVER baseline
        END AS volume_z
    FROM candles
    WINDOW baseline AS (PARTITION BY symbol ORDER BY window_start ROWS 19 PRECEDING)
)
SELECT symbol, date_trunc('hour', window_start) AS hour_start,
    first(open_price ORDER BY window_start) AS open_price,
    max(high_price) AS high_price,
    min(low_price) AS low_price,
    last(close_price ORDER BY window_start) AS close_price,
    sum(volume) AS volume,
    count(*) FILTER (round(abs(price_z), 6) > 2) AS price_anomalies,
    count(*) FILTER (round(abs(volume_z), 6) > 2) AS volume_anomalies
FROM scored
GROUP BY symbol, hour_start
