-- uses: exchange_trades
SELECT *,
    (buy_volume - sell_volume)::DOUBLE / (buy_volume + sell_volume)::DOUBLE AS imbalance,
    sum(buy_volume - sell_volume) OVER (PARTITION BY symbol, window_start::DATE ORDER BY window_start) AS day_balance
FROM (
    SELECT symbol, date_trunc('minute', trade_time) AS window_start,
        coalesce(sum(quantity) FILTER (NOT buyer_is_maker), 0) AS buy_volume,
        coalesce(sum(quantity) FILTER (buyer_is_maker), 0) AS sell_volume
    FROM (
        SELECT * FROM exchange_trades
        WHERE buyer_is_maker IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY frame_id) = 1
    )
    GROUP BY 1, 2
)
