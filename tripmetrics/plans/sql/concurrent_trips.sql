SELECT vehicle_type, mark_time, count(*) AS active_trips, count(DISTINCT driver_id) AS active_drivers
FROM (
    SELECT *, unnest(range(time_bucket(INTERVAL 5 MINUTE, start_time), end_time, INTERVAL 5 MINUTE)) AS mark_time
    FROM metered_trips
)
WHERE start_time <= mark_time AND mark_time < end_time
GROUP BY ALL
