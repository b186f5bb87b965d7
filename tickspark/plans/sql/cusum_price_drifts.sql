-- uses: minute_returns
WITH RECURSIVE scores AS MATERIALIZED (
    SELECT symbol, window_start, row_number() OVER (PARTITION BY symbol ORDER BY window_start) AS step,
        (log_return - avg(log_return) OVER whole) / stddev_pop(log_return) OVER whole AS z
    FROM minute_returns
    WINDOW whole AS (PARTITION BY symbol)
    QUALIFY count(*) OVER whole >= 5 AND min(log_return) OVER whole < max(log_return) OVER whole
), walk AS (
    SELECT DISTINCT symbol, NULL::TIMESTAMPTZ AS window_start, 0::BIGINT AS step, 0::DOUBLE AS up, 0::DOUBLE AS down,
        false AS alarm
    FROM scores
    UNION ALL
    SELECT *, round(greatest(next_up, next_down), 6) > 5
    FROM (
        SELECT scores.symbol, scores.window_start, scores.step,
            greatest(0, CASE WHEN alarm THEN 0 ELSE up END + z - 0.5) AS next_up,
            greatest(0, CASE WHEN alarm THEN 0 ELSE down END - z - 0.5) AS next_down
        FROM walk
        JOIN scores ON scores.symbol = walk.symbol AND scores.step = walk.step + 1
    )
)
SELECT symbol, window_start, CASE WHEN up > down THEN 'up' ELSE 'down' END AS direction, greatest(up, down) AS score,
    step - lag(step, 1, 0) OVER (PARTITION BY symbol ORDER BY step) AS returns_since
FROM walk
WHERE alarm
