WITH RECURSIVE usable AS MATERIALIZED (
    SELECT symbol, base_asset, quote_asset, last(close_price ORDER BY window_start)::DOUBLE AS rate
    FROM trading_pairs JOIN stored_candles USING (symbol)
    WHERE close_price > 0
    GROUP BY symbol, base_asset, quote_asset
), valued(asset, hops, via_symbol, dollar_value) USING KEY (asset) AS (
    SELECT 'DOLR', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT base_asset, min(hops) + 1, min(symbol), arg_min(rate * dollar_value, symbol)
    FROM valued
    JOIN usable ON quote_asset = asset
    WHERE base_asset NOT IN (SELECT asset FROM recurring.valued)
    GROUP BY base_asset
)
SELECT *
FROM (SELECT base_asset AS asset FROM usable UNION SELECT quote_asset FROM usable)
LEFT JOIN valued USING (asset)
