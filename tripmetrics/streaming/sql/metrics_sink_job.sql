WITH stored AS (
    SELECT entity_type, entity_id, coalesce(sum(trip_count), 0)::BIGINT AS stored_trips,
        coalesce(sum(total_revenue), 0) AS stored_revenue
    FROM (SELECT * FROM usable_results UNION ALL BY NAME SELECT * FROM stored_totals)
    GROUP BY ALL
)
SELECT stored.*, trip_count AS cached_trips, total_revenue AS cached_revenue, expires_at
FROM stored LEFT JOIN final_cache ON cache_key = entity_type || ':' || entity_id
