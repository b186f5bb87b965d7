SELECT trade_day, side,
    (row_number() OVER (PARTITION BY trade_day, side ORDER BY round(abs(price_change), 9) DESC, symbol))::INTEGER
        AS place,
    symbol, open_price, close_price, price_change
FROM (
    SELECT *, close_price::DOUBLE / open_price::DOUBLE - 1 AS price_change,
        CASE WHEN close_price > open_price THEN 'gainer' WHEN close_price < open_price THEN 'loser' END AS side
    FROM (
        SELECT window_start::DATE AS trade_day, symbol,
            first(open_price ORDER BY window_start) AS open_price,
                last(close_price ORDER BY window_start) AS close_price
        FROM stored_candles
        WHERE open_price > 0 AND close_price > 0
        GROUP BY 1, 2
    )
)
WHERE side IS NOT NULL
QUALIFY place <= 5
