-- uses: positive_ticks
SELECT symbol, hour_start, count(*) AS trade_count, sum(quantity) AS volume,
    sum(price::DOUBLE * quantity::DOUBLE) / sum(quantity)::DOUBLE AS vwap,
    sum(price::DOUBLE * held) / sum(held) AS twap
FROM (
    SELECT *,
        epoch_us(lead(trade_timestamp, 1, hour_start + INTERVAL 1 HOUR)
            OVER (PARTITION BY symbol, hour_start ORDER BY trade_timestamp, id))
            - epoch_us(trade_timestamp) AS held
    FROM (SELECT *, date_trunc('hour', trade_timestamp) AS hour_start FROM positive_ticks)
)
GROUP BY symbol, hour_start
