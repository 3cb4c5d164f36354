SELECT coalesce(type_then, 'unknown') AS type_at_trip, vehicle_type AS current_type,
    count(*) AS trip_count, avg(minutes) AS avg_duration,
    sum(km) AS total_distance, sum(revenue) AS total_revenue
FROM (
    SELECT t.*, (
        SELECT d.vehicle_type FROM drivers d
        WHERE d.driver_id = t.driver_id AND d.updated_at <= t.start_time
        ORDER BY d.updated_at DESC, d.row_no DESC LIMIT 1
    ) AS type_then
    FROM metered_trips t
)
GROUP BY 1, 2
