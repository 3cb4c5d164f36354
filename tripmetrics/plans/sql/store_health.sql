SELECT store, if(entity_id IS NULL, NULL, entity_type) AS entity_type,
    count(*) FILTER (alive) AS live_entries, count(*) FILTER (NOT alive) AS expired_entries,
    count(*) FILTER (
        alive AND NOT coalesce(
            trip_count IS NOT NULL AND isfinite(total_distance) AND isfinite(total_revenue)
                AND coalesce(isfinite(avg_duration), trip_count = 0),
            false
        )
    ) AS spoiled_entries,
    count(*) FILTER (entity_id IS NULL) AS malformed_keys,
    coalesce(sum(trip_count) FILTER (alive), 0)::BIGINT AS trip_count
FROM (
    SELECT 'persistent' AS store, true AS alive, * FROM stored_totals
    UNION ALL BY NAME
    SELECT 'latest' AS store, expires_at > max(expires_at) OVER () - INTERVAL 24 HOUR AS alive, * FROM cached_metrics
)
GROUP BY 1, 2
