-- uses: positive_ticks
SELECT *,
    volume::DOUBLE / (sum(volume) OVER (PARTITION BY symbol, trade_day))::DOUBLE AS volume_share,
    row_number() OVER (PARTITION BY symbol, trade_day ORDER BY volume DESC, price_level) = 1 AS is_peak
FROM (
    SELECT symbol, trade_day,
        (rpad(left(digits, 4), length(digits)::INTEGER, '0')::DECIMAL(28, 0) * 0.00000001)::DECIMAL(28, 8)
            AS price_level,
        sum(quantity) AS volume, count(*) AS trade_count
    FROM (SELECT *, (price * 100000000)::HUGEINT::VARCHAR AS digits FROM positive_ticks)
    GROUP BY 1, 2, 3
)
