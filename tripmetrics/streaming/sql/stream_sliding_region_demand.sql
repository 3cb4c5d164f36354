SELECT h3_region, time_bucket(INTERVAL 5 MINUTE, start_time) - to_minutes(back) AS window_start,
    window_start + INTERVAL 15 MINUTE AS window_end, count(*) AS trip_count, sum(finite_revenue) AS total_revenue
FROM (SELECT *, unnest([0, 5, 10]) AS back FROM metered_trips WHERE start_time IS NOT NULL)
GROUP BY 1, 2
