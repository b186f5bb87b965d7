WITH closes AS (
    SELECT * FROM stored_candles JOIN trading_pairs USING (symbol) WHERE close_price > 0
)
SELECT pair.symbol AS cross_symbol, base.symbol AS base_symbol, quote.symbol AS quote_symbol, pair.window_start,
    pair.close_price AS cross_price,
    base.close_price::DOUBLE / quote.close_price::DOUBLE AS implied_price,
    pair.close_price::DOUBLE / implied_price - 1 AS price_gap
FROM closes AS pair
JOIN closes AS base ON base.base_asset = pair.base_asset AND base.quote_asset = 'DOLR'
    AND base.window_start = pair.window_start
JOIN closes AS quote ON quote.base_asset = pair.quote_asset AND quote.quote_asset = 'DOLR'
    AND quote.window_start = pair.window_start
WHERE pair.quote_asset <> 'DOLR' AND round(abs(price_gap), 9) > 0.0003
