-- uses: parsed_frames
SELECT *
FROM parsed_frames
WHERE symbol IS NOT NULL AND price > 0 AND quantity > 0 AND trade_id IS NOT NULL AND trade_time IS NOT NULL
