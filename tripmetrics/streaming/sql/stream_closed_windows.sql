SELECT vehicle_type,
    time_bucket(INTERVAL 5 MINUTE, start_time) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS trip_count, avg(minutes) AS avg_duration,
    sum(km) AS total_distance, sum(revenue) AS total_revenue
FROM metered_trips
WHERE window_end + INTERVAL 10 MINUTE <= (SELECT max(start_time) FROM trips)
GROUP BY 1, 2
