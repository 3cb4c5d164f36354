SELECT DISTINCT driver AS driver_id, window_start,
    count(*) OVER (PARTITION BY driver, window_start) AS window_trips,
    count(*) OVER w AS trip_count, avg(minutes) OVER w AS avg_duration,
    sum(km) OVER w AS total_distance, sum(revenue) OVER w AS total_revenue
FROM (
    SELECT *, coalesce(driver_id, 'unknown') AS driver, time_bucket(INTERVAL 5 MINUTE, start_time) AS window_start
    FROM metered_trips WHERE start_time IS NOT NULL
)
WINDOW w AS (PARTITION BY driver ORDER BY window_start)
