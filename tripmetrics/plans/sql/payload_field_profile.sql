WITH fields AS (
    SELECT topic, arrived_at, f.key AS field_name, f.type AS kind
    FROM logged_messages, json_each(doc) f
    QUALIFY f.id = max(f.id) OVER (PARTITION BY layer, message_id, f.key)
)
SELECT topic, field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN regexp_matches(kind, 'INT|DOUBLE') THEN 'number' ELSE lower(kind) END
        AS json_type,
    count(*) AS message_count, min(arrived_at) AS first_seen, max(arrived_at) AS last_seen
FROM fields
GROUP BY ALL
