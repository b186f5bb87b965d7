-- Every frame with its status and, for trades, the fields that are of the right kind.
SELECT frame_id, received_at, status,
    CASE WHEN json_type(trade, '$.s') = 'VARCHAR' THEN trade ->> '$.s' END AS symbol,
    CASE WHEN json_type(trade, '$.p') = 'VARCHAR' THEN trade ->> '$.p' END AS price_text,
    CASE WHEN json_type(trade, '$.q') = 'VARCHAR' THEN trade ->> '$.q' END AS quantity_text,
    TRY_CAST(price_text AS DECIMAL(28, 8)) AS price,
    TRY_CAST(quantity_text AS DECIMAL(28, 8)) AS quantity,
    CASE WHEN json_type(trade, '$.t') LIKE '%BIGINT' THEN TRY_CAST(trade ->> '$.t' AS BIGINT) END AS trade_id,
    CASE WHEN json_type(trade, '$.b') LIKE '%BIGINT' THEN TRY_CAST(trade ->> '$.b' AS BIGINT) END AS buyer_order_id,
    CASE WHEN json_type(trade, '$.a') LIKE '%BIGINT' THEN TRY_CAST(trade ->> '$.a' AS BIGINT) END AS seller_order_id,
    CASE WHEN json_type(trade, '$.T') LIKE '%BIGINT' THEN TRY_CAST(trade ->> '$.T' AS BIGINT) END AS trade_millis,
    CASE WHEN json_type(trade, '$.E') LIKE '%BIGINT' THEN TRY_CAST(trade ->> '$.E' AS BIGINT) END AS event_millis,
    CASE WHEN trade_millis BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(trade_millis) AT TIME ZONE 'UTC' END AS trade_time,
    CASE WHEN event_millis BETWEEN -62135596800000 AND 253402300799999
        THEN epoch_ms(event_millis) AT TIME ZONE 'UTC' END AS event_time,
    CASE WHEN json_type(trade, '$.m') = 'BOOLEAN' THEN (trade ->> '$.m') = 'true' END AS buyer_is_maker
FROM (
    SELECT frame_id, received_at,
        CASE WHEN json_valid(frame) THEN CASE WHEN json_type(frame) = 'OBJECT' THEN frame END END AS body,
        CASE
            WHEN body IS NULL THEN 'malformed_json'
            WHEN json_type(body, '$.data') IS DISTINCT FROM 'OBJECT' THEN 'missing_data'
            WHEN (body ->> '$.data.e') = 'trade' THEN 'trade'
            ELSE 'other_event'
        END AS status,
        CASE WHEN status = 'trade' THEN json_extract(body, '$.data') END AS trade
    FROM feed_frames
)
