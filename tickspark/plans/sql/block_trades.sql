-- uses: positive_ticks
SELECT id, symbol, trade_timestamp, price, quantity, cutoff, quantity::DOUBLE / day_volume::DOUBLE AS day_share
FROM positive_ticks
JOIN (
    SELECT symbol, trade_day, list(quantity ORDER BY quantity)[(99 * count(*) + 99) // 100] AS cutoff,
        sum(quantity) AS day_volume
    FROM positive_ticks
    GROUP BY symbol, trade_day
) USING (symbol, trade_day)
WHERE quantity > cutoff
