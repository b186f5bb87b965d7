-- uses: exchange_trades
SELECT symbol,
    CASE WHEN buyer_is_maker THEN 'sell' ELSE 'buy' END AS side,
    CASE WHEN buyer_is_maker THEN seller_order_id ELSE buyer_order_id END AS order_id,
    min(trade_time) AS started_at, count(*) AS fill_count, count(DISTINCT price) AS price_levels,
        sum(quantity) AS quantity,
    first(price ORDER BY trade_id) AS first_price, last(price ORDER BY trade_id) AS last_price,
    sum(price::DOUBLE * quantity::DOUBLE) / sum(quantity)::DOUBLE AS average_price
FROM (
    SELECT * FROM exchange_trades
    WHERE buyer_is_maker IS NOT NULL AND buyer_order_id IS NOT NULL AND seller_order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY frame_id) = 1
)
GROUP BY 1, 2, 3
HAVING price_levels >= 2
