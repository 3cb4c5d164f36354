WITH kept AS (
    SELECT entity_type AS kind, coalesce(entity_id, 'unknown') AS entity_id, arrived_at, reason IS NULL AS accepted
    FROM measured_messages
    WHERE layer = 'enriched' AND entity_type IS NOT NULL
), reports AS (
    SELECT DISTINCT time_bucket(INTERVAL 6 HOUR, arrived_at) + INTERVAL 6 HOUR AS stretch_end,
        unnest(['driver', 'passenger', 'vehicle_type', 'h3']) AS entity_type
    FROM kept
)
SELECT stretch_end, entity_type,
    count(*) FILTER (arrived_at < stretch_end) AS messages_read,
    count(*) FILTER (arrived_at >= stretch_end) AS messages_waiting,
    count(*) FILTER (arrived_at < stretch_end AND accepted) AS trip_count,
    count(*) FILTER (arrived_at < stretch_end AND NOT accepted) AS rejected_count,
    count(DISTINCT (entity_id, time_bucket(INTERVAL 5 MINUTE, arrived_at)))
        FILTER (arrived_at < stretch_end AND accepted) AS window_count
FROM reports LEFT JOIN kept ON kind = entity_type
GROUP BY ALL
