SELECT entity_type, entity_id, count(*) AS trip_count, avg(minutes) AS avg_duration,
    sum(km) AS total_distance, sum(revenue) AS total_revenue
FROM (
    SELECT * FROM raw_trips_by_entity
    QUALIFY trip_id IS NULL OR rank() OVER (PARTITION BY trip_id ORDER BY arrived_at DESC, message_id DESC) = 1
)
GROUP BY ALL
