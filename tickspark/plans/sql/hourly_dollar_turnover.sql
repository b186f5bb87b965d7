-- uses: positive_ticks
WITH listed AS (
    SELECT * FROM positive_ticks JOIN trading_pairs USING (symbol)
), rates AS (
    SELECT base_asset AS asset, trade_timestamp AS quoted_at, last(price ORDER BY id)::DOUBLE AS rate
    FROM listed
    WHERE quote_asset = 'DOLR'
    GROUP BY 1, 2
)
SELECT symbol, date_trunc('hour', trade_timestamp) AS hour_start, count(*) AS trade_count,
    count(*) - count(dollars) AS unpriced_count, sum(dollars) AS turnover
FROM (
    SELECT listed.*, price::DOUBLE * quantity::DOUBLE * CASE WHEN quote_asset = 'DOLR' THEN 1 ELSE rate END AS dollars
    FROM listed
    ASOF LEFT JOIN rates ON asset = quote_asset AND quoted_at <= trade_timestamp
)
GROUP BY 1, 2
