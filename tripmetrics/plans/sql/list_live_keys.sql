SELECT entity, cache_key, count(*) OVER (PARTITION BY entity) AS key_count
FROM listed_keys
WHERE expires_at > TIMESTAMP '2025-03-31'
