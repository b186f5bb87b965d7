-- uses: parsed_frames
SELECT symbol, lag(trade_id) OVER (PARTITION BY symbol ORDER BY trade_id) + 1 AS first_missing,
    trade_id - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count, noticed_at
FROM (
    SELECT symbol, trade_id, min(received_at) AS noticed_at
    FROM parsed_frames
    WHERE symbol IS NOT NULL AND trade_id IS NOT NULL
    GROUP BY symbol, trade_id
)
QUALIFY missing_count > 0
