-- uses: flagged_candles
WITH closes AS (
    SELECT symbol, window_start, close_price FROM stored_candles WHERE close_price > 0
), probes AS (
    SELECT flagged.*, horizon_minutes, close_price AS start_price, ohlcv_ref + to_minutes(horizon_minutes) AS until
    FROM flagged_candles AS flagged
    JOIN closes ON closes.symbol = flagged.symbol AND window_start = ohlcv_ref,
    (VALUES (5), (15), (60)) AS horizons(horizon_minutes)
)
SELECT probes.symbol, anomaly_type, ohlcv_ref, horizon_minutes, start_price,
    CASE WHEN window_start > ohlcv_ref THEN window_start END AS end_at,
    CASE WHEN window_start > ohlcv_ref THEN close_price END AS end_price,
    end_price::DOUBLE / start_price::DOUBLE - 1 AS forward_return
FROM probes
ASOF JOIN closes ON closes.symbol = probes.symbol AND window_start <= until
