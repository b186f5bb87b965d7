SELECT symbol, window_start, rule_name
FROM (
    SELECT symbol, window_start,
        open_price IS NULL OR high_price IS NULL OR low_price IS NULL OR close_price IS NULL
            OR volume IS NULL AS missing_value,
        high_price < low_price AS high_below_low,
        open_price > high_price OR open_price < low_price OR close_price > high_price
            OR close_price < low_price AS outside_range,
        open_price <= 0 OR high_price <= 0 OR low_price <= 0 OR close_price <= 0 AS non_positive_price,
        volume <= 0 AS non_positive_volume,
        window_start <> date_trunc('minute', window_start) AS unaligned_start,
        symbol NOT IN (SELECT symbol FROM trading_pairs) AS unlisted_symbol
    FROM stored_candles
) UNPIVOT (broken FOR rule_name IN (COLUMNS(* EXCLUDE (symbol, window_start))))
WHERE broken
