-- uses: parsed_frames
SELECT frame_id, status, symbol, trade_id, price, quantity, buyer_order_id, seller_order_id, trade_time, event_time,
    buyer_is_maker
FROM parsed_frames
