-- uses: minute_returns
WITH paired AS (
    SELECT symbol, window_start, log_return AS own_return,
        median(log_return) OVER (PARTITION BY window_start) AS market_return
    FROM minute_returns
    WHERE symbol IN (SELECT symbol FROM trading_pairs WHERE quote_asset = 'DOLR')
    QUALIFY count(*) OVER (PARTITION BY window_start) >= 5
), fits AS (
    SELECT symbol, regr_intercept(own_return, market_return) AS alpha, regr_slope(own_return, market_return) AS beta
    FROM paired
    GROUP BY symbol
    HAVING count(*) >= 20 AND min(own_return) < max(own_return) AND min(market_return) < max(market_return)
), residuals AS (
    SELECT *, own_return - alpha - beta * market_return AS residual FROM paired JOIN fits USING (symbol)
)
SELECT symbol, window_start, own_return, market_return, beta, residual / deviation AS z_score
FROM residuals
JOIN (SELECT symbol, stddev_pop(residual) AS deviation FROM residuals GROUP BY symbol) USING (symbol)
WHERE deviation >= 1e-12 AND round(abs(z_score), 6) > 2
