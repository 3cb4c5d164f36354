SELECT coalesce(rider_plan, 'unknown') AS rider_plan, vehicle_type, count(DISTINCT passenger_id) AS passenger_count,
    count(*) AS trip_count, avg(minutes) AS avg_duration,
    sum(km) AS total_distance, sum(revenue) AS total_revenue
FROM metered_trips
LEFT JOIN (SELECT * FROM passengers QUALIFY row_no = max(row_no) OVER (PARTITION BY passenger_id))
    USING (passenger_id)
GROUP BY 1, 2
