-- uses: exchange_trades
SELECT symbol, trade_id, frame_id, price, quantity, trade_time
FROM exchange_trades
QUALIFY row_number() OVER (PARTITION BY symbol, trade_id ORDER BY frame_id) = 1
