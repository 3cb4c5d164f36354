SELECT topic, date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS message_count,
    coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (payload IS NOT NULL AND delivery > 1) AS redelivered,
    coalesce(max(epoch_us(arrived_at) - epoch_us(previous)), 0) / 1e6 AS longest_silence
FROM (
    SELECT topic, arrived_at, payload,
        row_number() OVER (PARTITION BY topic, payload ORDER BY arrived_at) AS delivery,
        lag(arrived_at) OVER (PARTITION BY topic ORDER BY arrived_at) AS previous
    FROM logged_messages
)
GROUP BY ALL
