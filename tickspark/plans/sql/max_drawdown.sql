WITH closes AS (
    SELECT symbol, window_start, close_price, max(close_price)
        OVER (PARTITION BY symbol ORDER BY window_start) AS peak_price
    FROM stored_candles
    WHERE close_price > 0
), worst AS (
    SELECT *, 1 - close_price::DOUBLE / peak_price::DOUBLE AS drawdown
    FROM closes
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(drawdown, 9) DESC, window_start) = 1
)
SELECT symbol, drawdown,
    min(closes.window_start) FILTER (closes.close_price = worst.peak_price) AS peak_at,
    worst.peak_price,
    worst.window_start AS trough_at,
    worst.close_price AS trough_price,
    min(closes.window_start) FILTER (closes.window_start > worst.window_start
        AND closes.close_price >= worst.peak_price) AS recovered_at
FROM worst
JOIN closes USING (symbol)
GROUP BY symbol, drawdown, worst.peak_price, worst.window_start, worst.close_price
