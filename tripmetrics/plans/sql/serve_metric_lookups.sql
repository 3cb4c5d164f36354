SELECT request_id, entity || ':' || r.entity_id AS cache_key, if(c.cache_key IS NULL, 404, 200) AS status,
    trip_count, avg_duration, total_distance, total_revenue, start_text AS start_time
FROM api_requests r
LEFT JOIN cached_metrics c ON c.cache_key = entity || ':' || r.entity_id AND expires_at > requested_at
WHERE r.entity_id IS NOT NULL
