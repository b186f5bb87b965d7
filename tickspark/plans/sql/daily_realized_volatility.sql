-- uses: minute_returns
SELECT symbol, window_start::DATE AS trade_day,
    count(log_return) AS return_count,
    sqrt(sum(log_return ^ 2)) AS realized_vol,
    max(abs(log_return)) AS largest_move,
    sqrt(sum(CASE WHEN low_price > 0 AND high_price >= low_price
        THEN ln(high_price::DOUBLE / low_price::DOUBLE) ^ 2 END) / (4 * ln(2))) AS range_vol
FROM stored_candles
LEFT JOIN minute_returns USING (symbol, window_start)
GROUP BY 1, 2
