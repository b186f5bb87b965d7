-- Every message with its typed fields and the first reason, if any, to reject it.
SELECT *,
    CASE
        WHEN message IS NULL THEN 'malformed_json'
        WHEN symbol IS NULL THEN 'missing_symbol'
        WHEN price IS NULL THEN 'bad_price'
        WHEN quantity IS NULL THEN 'bad_quantity'
        WHEN trade_time IS NULL THEN 'bad_timestamp'
    END AS reject_reason
FROM (
    SELECT topic_partition, topic_offset, appended_at,
        CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload END END AS message,
        CASE WHEN json_type(message, '$.symbol') = 'VARCHAR' THEN message ->> '$.symbol' END AS symbol,
        TRY_CAST(message ->> '$.price' AS DECIMAL(28, 8)) AS price,
        TRY_CAST(message ->> '$.quantity' AS DECIMAL(28, 8)) AS quantity,
        CASE WHEN json_type(message, '$.timestamp') LIKE '%BIGINT'
            THEN TRY_CAST(message ->> '$.timestamp' AS BIGINT) END AS millis,
        CASE WHEN millis BETWEEN -62135596800000 AND 253402300799999
            THEN epoch_ms(millis) AT TIME ZONE 'UTC' END AS trade_time
    FROM trade_messages
)
