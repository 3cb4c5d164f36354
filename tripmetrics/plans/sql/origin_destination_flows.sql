WITH flows AS (
    SELECT h3_region AS origin, coalesce(end_location_id::VARCHAR, 'unknown') AS destination,
        count(*) AS trip_count, avg(minutes) AS avg_duration,
        sum(km) AS total_distance, sum(revenue) AS total_revenue
    FROM metered_trips GROUP BY ALL
)
SELECT f.*, f.trip_count / sum(f.trip_count) OVER (PARTITION BY f.origin) AS origin_share,
    f.trip_count - coalesce(back.trip_count, 0) AS net_trips
FROM flows f LEFT JOIN flows back ON back.origin = f.destination AND back.destination = f.origin
