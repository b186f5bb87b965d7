WITH changes AS (
    SELECT *
    FROM (SELECT DISTINCT batch_id, symbol, window_start, open_price, high_price, low_price, close_price,
        volume FROM candle_updates WHERE symbol IS NOT NULL)
    QUALIFY [open_price, high_price, low_price, close_price, volume] IS DISTINCT FROM
        lag([open_price, high_price, low_price, close_price, volume])
            OVER (PARTITION BY symbol, window_start ORDER BY batch_id)
)
SELECT symbol, window_start,
    (row_number() OVER candle)::INTEGER AS version,
    batch_id AS valid_from_batch,
    lead(batch_id) OVER candle AS valid_to_batch,
    open_price, high_price, low_price, close_price, volume::DECIMAL(38, 8) AS volume,
    (CASE WHEN version = 1 THEN changes.volume ELSE changes.volume - lag(changes.volume) OVER candle END)::DECIMAL(38,
        8) AS volume_added
FROM changes
WINDOW candle AS (PARTITION BY symbol, window_start ORDER BY batch_id)
