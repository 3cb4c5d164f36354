SELECT 'latest' AS store, entity_type, entity_id, trip_count, avg_duration, total_distance, total_revenue
FROM cached_metrics
WHERE entity_id IS NOT NULL AND expires_at > TIMESTAMP '2025-03-31'
UNION ALL BY NAME
SELECT 'persistent' AS store, * FROM stored_totals
