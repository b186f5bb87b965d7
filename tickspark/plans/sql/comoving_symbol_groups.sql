-- uses: return_correlations
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS symbol, unnest([symbol_b, symbol_a]) AS linked
    FROM return_correlations
    WHERE round(correlation, 6) >= 0.7
), reach AS (
    SELECT DISTINCT symbol, symbol AS member FROM stored_candles
    UNION
    SELECT reach.symbol, linked FROM reach JOIN links ON links.symbol = reach.member
)
SELECT symbol, min(member) AS group_symbol, count(*) AS group_size,
    (SELECT count(*) FROM links WHERE links.symbol = reach.symbol) AS link_count
FROM reach
GROUP BY symbol
