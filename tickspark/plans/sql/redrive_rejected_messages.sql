-- uses: decoded_messages, valid_trades
WITH members AS (
    SELECT topic_partition, topic_offset, member.type, member.value ->> '$' AS text,
        translate(member.key, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name,
        TRY_CAST(regexp_replace(text, '^([0-9]+),([0-9]+)$', '\1.\2') AS DECIMAL(28, 8)) AS amount
    FROM (FROM decoded_messages WHERE reject_reason IS NOT NULL), json_each(message) AS member
), repaired AS (
    SELECT topic_partition, topic_offset,
        max(text) FILTER (name = 'symbol' AND type = 'VARCHAR') AS symbol,
        max(amount) FILTER (name = 'price') AS price,
        max(amount) FILTER (name = 'quantity') AS quantity,
        max(TRY_CAST(text AS BIGINT)) FILTER (
            name = 'timestamp' AND (type LIKE '%BIGINT' OR type = 'VARCHAR' AND regexp_full_match(text, '[0-9]+'))
        ) AS millis
    FROM members
    GROUP BY topic_partition, topic_offset
    HAVING count(*) = count(DISTINCT name)
), trades AS (
    SELECT *, true AS is_recovered FROM repaired
    WHERE symbol IS NOT NULL AND price IS NOT NULL AND quantity IS NOT NULL
        AND millis BETWEEN -62135596800000 AND 253402300799999
    UNION ALL
    SELECT topic_partition, topic_offset, symbol, price, quantity, millis, false FROM valid_trades
)
SELECT symbol, date_trunc('minute', epoch_ms(millis) AT TIME ZONE 'UTC') AS window_start,
    first(price ORDER BY millis, topic_partition, topic_offset) AS open_price,
    max(price) AS high_price,
    min(price) AS low_price,
    last(price ORDER BY millis, topic_partition, topic_offset) AS close_price,
    sum(quantity) AS volume,
    count(*) AS trade_count,
    count(*) FILTER (is_recovered) AS recovered_count
FROM trades
GROUP BY symbol, window_start
HAVING recovered_count > 0
