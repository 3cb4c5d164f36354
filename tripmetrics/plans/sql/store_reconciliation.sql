SELECT entity_type, entity_id, stored_trips, cached_trips,
    CASE
        WHEN stored_trips IS NULL THEN 'cache_only'
        WHEN cached_trips IS NULL THEN 'store_only'
        WHEN cached_trips > stored_trips THEN 'cache_ahead'
        ELSE 'consistent'
    END AS status
FROM (SELECT entity_type, entity_id, coalesce(trip_count, 0)::BIGINT AS stored_trips FROM stored_totals)
FULL JOIN (
    SELECT entity_type, entity_id, coalesce(trip_count, 0) AS cached_trips
    FROM cached_metrics WHERE entity_id IS NOT NULL
) USING (entity_type, entity_id)
