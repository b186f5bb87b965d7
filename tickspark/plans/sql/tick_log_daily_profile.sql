SELECT trade_timestamp::DATE AS trade_day,
    count(*) AS tick_count,
    count(DISTINCT symbol) AS symbol_count,
    count(*) - count(symbol) AS null_symbols,
    count(*) - count(price) AS null_prices,
    count(*) - count(quantity) AS null_quantities,
    count(*) FILTER (price <= 0 OR quantity <= 0) AS non_positive,
    count(symbol) FILTER (NOT listed) AS unlisted,
    count(symbol) FILTER (NOT listed AND listed_once_tidied) AS respelt,
    count(*) - count(DISTINCT (symbol, price, quantity, trade_timestamp)) AS repeated
FROM (
    SELECT *,
        symbol IN (SELECT symbol FROM trading_pairs) AS listed,
        translate(trim(symbol, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            IN (SELECT symbol FROM trading_pairs) AS listed_once_tidied
    FROM raw_ticks
)
GROUP BY 1
