-- uses: complete_ticks
SELECT id,
    json_object(
        'symbol', symbol, 'price', price::VARCHAR, 'quantity', quantity::VARCHAR,
        'timestamp', (epoch_us(trade_timestamp) - (epoch_us(trade_timestamp) % 1000 + 1000) % 1000) // 1000
    )::VARCHAR AS payload
FROM complete_ticks
