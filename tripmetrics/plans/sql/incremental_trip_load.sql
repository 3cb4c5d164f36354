WITH loaded AS (
    SELECT entity_type, entity_id, count(*) AS n, sum(minutes) AS minutes, sum(km) AS km, sum(revenue) AS revenue
    FROM trips_by_entity GROUP BY ALL
)
SELECT entity_type, entity_id, coalesce(s.trip_count, 0) + n AS trip_count,
    (coalesce(s.avg_duration, 0) * coalesce(s.trip_count, 0) + minutes) / (coalesce(s.trip_count, 0) + n)
        AS avg_duration,
    coalesce(s.total_distance, 0) + km AS total_distance, coalesce(s.total_revenue, 0) + revenue AS total_revenue
FROM loaded LEFT JOIN stored_totals s USING (entity_type, entity_id)
UNION ALL BY NAME
SELECT * FROM stored_totals ANTI JOIN loaded USING (entity_type, entity_id)
