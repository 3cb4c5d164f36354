-- The accepted messages of the four enriched topics.
SELECT * REPLACE (coalesce(entity_id, 'unknown') AS entity_id)
FROM measured_messages
WHERE layer = 'enriched' AND entity_type IS NOT NULL AND reason IS NULL
