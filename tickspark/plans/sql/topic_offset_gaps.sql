SELECT topic_partition, lag(topic_offset) OVER log + 1 AS first_missing, topic_offset - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing_count, lag(appended_at) OVER log AS before_at, appended_at AS after_at
FROM trade_messages
WINDOW log AS (PARTITION BY topic_partition ORDER BY topic_offset)
QUALIFY missing_count > 0
