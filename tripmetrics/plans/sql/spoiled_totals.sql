WITH parts AS (
    SELECT entity_type, entity_id, NOT isfinite(minutes + km + revenue) AS faulty, start_time, 1 AS n,
        if(isfinite(minutes), minutes, 0) AS minutes, if(isfinite(km), km, 0) AS km,
        if(isfinite(revenue), revenue, 0) AS revenue
    FROM trips_by_entity
    UNION ALL
    SELECT entity_type, entity_id, false, NULL, coalesce(trip_count, 0),
        coalesce(avg_duration, 0) * coalesce(trip_count, 0), coalesce(total_distance, 0), coalesce(total_revenue, 0)
    FROM stored_totals
)
SELECT entity_type, entity_id,
    count(*) FILTER (faulty) AS faulty_trips, min(start_time) FILTER (faulty) AS first_fault,
    sum(n)::BIGINT AS trip_count, if(isfinite(sum(minutes)), sum(minutes) / nullif(sum(n), 0), NULL) AS avg_duration,
    if(isfinite(sum(km)), sum(km), NULL) AS total_distance,
    if(isfinite(sum(revenue)), sum(revenue), NULL) AS total_revenue,
    isfinite(sum(minutes + km + revenue)) AS restorable
FROM parts
GROUP BY 1, 2
HAVING faulty_trips > 0 OR NOT restorable
