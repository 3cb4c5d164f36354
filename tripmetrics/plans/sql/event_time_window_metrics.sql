SELECT entity_type, entity_id,
    time_bucket(INTERVAL 5 MINUTE, start_time) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS trip_count, avg(minutes) AS avg_duration,
    sum(km) AS total_distance, sum(revenue) AS total_revenue, min(start_time) AS start_time
FROM trips_by_entity
WHERE start_time IS NOT NULL
GROUP BY 1, 2, 3
