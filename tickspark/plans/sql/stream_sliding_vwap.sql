-- uses: positive_ticks
SELECT symbol, window_start - to_minutes(minutes_back) AS window_start, count(*) AS trade_count,
    sum(quantity) AS volume,
    sum(price::DOUBLE * quantity::DOUBLE) / sum(quantity)::DOUBLE AS vwap
FROM positive_ticks, range(5) AS steps(minutes_back)
GROUP BY 1, 2
