SELECT symbol, window_start, (row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC))::INTEGER AS recency,
    close_price, volume
FROM stored_candles
QUALIFY recency <= 20
