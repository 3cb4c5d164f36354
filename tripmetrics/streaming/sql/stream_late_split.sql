SELECT h3_region, time_bucket(INTERVAL 5 MINUTE, start_time) AS window_start,
    count(*) FILTER (NOT late) AS trip_count, sum(if(late, 0, revenue)) AS total_revenue,
    count(*) FILTER (late) AS late_count, sum(if(late, revenue, 0)) AS late_revenue
FROM (SELECT *, arrived_at > start_time + INTERVAL 60 MINUTE AS late FROM raw_trips)
WHERE reason IS NULL AND start_time IS NOT NULL
GROUP BY 1, 2
