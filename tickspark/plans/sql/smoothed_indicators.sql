WITH RECURSIVE steps AS MATERIALIZED (
    SELECT symbol, window_start, close_price::DOUBLE AS price,
        row_number() OVER history AS step,
        lag(close_price) OVER history AS previous,
        greatest(close_price - previous, 0)::DOUBLE AS rise,
        greatest(previous - close_price, 0)::DOUBLE AS fall,
        greatest(high_price - low_price, abs(high_price - previous), abs(low_price - previous))::DOUBLE AS true_range
    FROM stored_candles
    WHERE high_price IS NOT NULL AND low_price IS NOT NULL AND close_price IS NOT NULL
    WINDOW history AS (PARTITION BY symbol ORDER BY window_start)
), walk AS (
    SELECT symbol, window_start, step, price AS ema_12, price AS ema_26, NULL::DOUBLE AS gain, NULL::DOUBLE AS loss,
        NULL::DOUBLE AS atr_14
    FROM steps
    WHERE step = 1
    UNION ALL
    SELECT steps.symbol, steps.window_start, steps.step,
        (2 * price + 11 * ema_12) / 13,
        (2 * price + 25 * ema_26) / 27,
        coalesce((rise + 13 * gain) / 14, rise),
        coalesce((fall + 13 * loss) / 14, fall),
        coalesce((true_range + 13 * atr_14) / 14, true_range)
    FROM walk
    JOIN steps ON steps.symbol = walk.symbol AND steps.step = walk.step + 1
)
SELECT symbol, window_start, ema_12, ema_26, 100 * gain / nullif(gain + loss, 0) AS rsi_14, atr_14 FROM walk
