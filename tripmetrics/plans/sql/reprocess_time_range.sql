SELECT start_time::DATE AS trip_date, coalesce(driver_id, 'unknown') AS driver_id,
    count(*) AS trip_count, avg(minutes) AS avg_duration,
    sum(km) AS total_distance, sum(revenue) AS total_revenue
FROM metered_trips
WHERE start_time >= TIMESTAMP '2025-03-10' AND start_time < TIMESTAMP '2025-03-17'
GROUP BY 1, 2
