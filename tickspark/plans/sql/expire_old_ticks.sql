-- uses: tick_candles
WITH kept AS (
    SELECT DISTINCT trade_timestamp::DATE AS trade_day FROM raw_ticks ORDER BY trade_day DESC LIMIT 2
), candles AS (
    SELECT symbol, window_start::DATE AS trade_day, count(*) FILTER (is_added) AS added, sum(volume) AS candle_volume
    FROM (
        SELECT symbol, window_start, volume, false AS is_added FROM stored_candles
        UNION ALL
        SELECT symbol, window_start, volume, true
        FROM tick_candles ANTI JOIN stored_candles USING (symbol, window_start)
        WHERE window_start::DATE NOT IN (FROM kept)
    )
    GROUP BY ALL
), ticks AS (
    SELECT symbol, trade_day, count(*) FILTER (NOT is_kept) AS ticks_removed, count(*) FILTER (is_kept) AS ticks_left
    FROM (SELECT symbol, trade_timestamp::DATE AS trade_day, trade_day IN (FROM kept) AS is_kept FROM raw_ticks)
    GROUP BY ALL
)
SELECT ticks.*, coalesce(added, 0) AS candles_added, candle_volume
FROM ticks LEFT JOIN candles USING (symbol, trade_day)
