SELECT h3_region, isodow(start_time)::INTEGER AS weekday, hour(start_time)::INTEGER AS hour_of_day,
    count(*) AS trip_count, count(*) / sum(count(*)) OVER (PARTITION BY h3_region) AS region_share,
    median(duration_min) FILTER (isfinite(duration_min)) AS median_duration
FROM metered_trips
WHERE start_time IS NOT NULL
GROUP BY 1, 2, 3
