-- uses: minute_returns
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS common_minutes,
    CASE WHEN min(a.log_return) < max(a.log_return) AND min(b.log_return) < max(b.log_return)
        THEN corr(a.log_return, b.log_return)
    END AS correlation
FROM minute_returns AS a
JOIN minute_returns AS b ON b.window_start = a.window_start AND a.symbol < b.symbol
GROUP BY 1, 2
HAVING count(*) >= 20
