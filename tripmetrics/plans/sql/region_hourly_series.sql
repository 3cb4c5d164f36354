WITH timed AS (SELECT *, date_trunc('hour', start_time) AS hour_start FROM metered_trips WHERE start_time IS NOT NULL),
grid AS (
    SELECT * FROM (SELECT DISTINCT h3_region FROM timed),
        (SELECT unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM timed)
)
SELECT h3_region, hour_start, count(trip_id) AS trip_count, coalesce(sum(finite_revenue), 0) AS total_revenue,
    (sum(count(trip_id)) OVER (w ROWS 23 PRECEDING))::BIGINT AS trips_24h,
    lag(count(trip_id), 24) OVER w AS trips_day_before
FROM grid LEFT JOIN timed USING (h3_region, hour_start)
GROUP BY h3_region, hour_start
WINDOW w AS (PARTITION BY h3_region ORDER BY hour_start)
