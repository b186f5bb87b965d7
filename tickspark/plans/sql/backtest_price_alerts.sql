-- The strategy played through one decision at a time.
WITH RECURSIVE scores AS (
    SELECT symbol, lead(window_start) OVER tape AS filled_at, lead(open_price) OVER tape AS price,
        CASE WHEN count(*) OVER tape >= 5 AND min(close_price) OVER tape < max(close_price) OVER tape
            THEN round((close_price::DOUBLE - avg(close_price) OVER tape) / stddev_pop(close_price) OVER tape, 6)
        END AS z
    FROM stored_candles
    WHERE open_price > 0 AND close_price > 0
    WINDOW tape AS (PARTITION BY symbol ORDER BY window_start ROWS 19 PRECEDING)
), decisions AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY filled_at) AS step
    FROM scores WHERE z IS NOT NULL AND filled_at IS NOT NULL
), held AS (
    SELECT DISTINCT symbol, 0::BIGINT AS step, 'none' AS side FROM decisions
    UNION ALL
    SELECT held.symbol, decisions.step,
        CASE
            WHEN side = 'long' AND z < 0 OR side = 'short' AND z > 0 THEN side
            WHEN z < -2 THEN 'long'
            WHEN z > 2 THEN 'short'
            ELSE 'none'
        END
    FROM held JOIN decisions ON decisions.symbol = held.symbol AND decisions.step = held.step + 1
), changes AS (
    SELECT * FROM held JOIN decisions USING (symbol, step)
    QUALIFY side != lag(side, 1, 'none') OVER (PARTITION BY symbol ORDER BY step)
), positions AS (
    SELECT symbol, filled_at AS entry_at, side, price AS entry_price,
        lead(filled_at) OVER tape AS exit_at, lead(price) OVER tape AS exit_price,
        (exit_price::DOUBLE / price::DOUBLE - 1) * if(side = 'long', 1, -1) AS trade_return
    FROM changes
    WINDOW tape AS (PARTITION BY symbol ORDER BY step)
    QUALIFY side != 'none'
)
SELECT *, CASE WHEN exit_at IS NOT NULL
    THEN sum(trade_return) OVER (PARTITION BY symbol ORDER BY entry_at) END AS running_return
FROM positions
