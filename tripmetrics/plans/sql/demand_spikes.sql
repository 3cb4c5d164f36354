WITH hourly AS (
    SELECT h3_region, date_trunc('hour', start_time) AS hour_start, count(*) AS trip_count,
        least(7, min(start_time)::DATE - (SELECT min(start_time)::DATE FROM trips)) AS known_days
    FROM metered_trips WHERE start_time IS NOT NULL GROUP BY 1, 2
)
SELECT a.h3_region, a.hour_start, a.trip_count, coalesce(sum(b.trip_count), 0) / a.known_days AS baseline
FROM hourly a
LEFT JOIN hourly b ON a.h3_region = b.h3_region AND hour(a.hour_start) = hour(b.hour_start)
    AND b.hour_start < a.hour_start AND b.hour_start >= a.hour_start - INTERVAL 7 DAY
WHERE a.known_days > 0 AND a.trip_count >= 5
GROUP BY a.h3_region, a.hour_start, a.trip_count, a.known_days
HAVING a.trip_count > 4 * baseline
