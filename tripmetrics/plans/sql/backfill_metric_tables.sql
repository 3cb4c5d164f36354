SELECT entity_type, entity_id, count(*) AS trip_count, avg(minutes) AS avg_duration,
    sum(km) AS total_distance, sum(revenue) AS total_revenue, min(start_time) AS start_time
FROM trips_by_entity
GROUP BY ALL
