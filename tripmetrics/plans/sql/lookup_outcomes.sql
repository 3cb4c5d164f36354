SELECT date_trunc('hour', requested_at) AS hour_start,
    if(entity IN ('driver', 'passenger', 'vehicle_type', 'h3'), entity, 'other') AS entity_type,
    count(*) AS lookup_count,
    count(*) FILTER (expires_at > requested_at) AS served_count,
    count(*) FILTER (expires_at <= requested_at) AS expired_count,
    count(*) FILTER (expires_at IS NULL AND is_stored) AS stored_only_count,
    count(*) FILTER (expires_at IS NULL AND NOT is_stored) AS unknown_count
FROM (
    SELECT *, entity || ':' || entity_id IN (SELECT entity_type || ':' || entity_id FROM stored_totals) AS is_stored
    FROM api_requests WHERE entity_id IS NOT NULL
)
LEFT JOIN cache_entries ON cache_key = entity || ':' || entity_id
GROUP BY 1, 2
