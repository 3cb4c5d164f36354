WITH spans AS (
    SELECT driver_id, start_time, greatest(start_time, end_time) AS ends, finite_revenue,
        max(greatest(start_time, end_time)) OVER (
            PARTITION BY driver_id ORDER BY start_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS busy_until
    FROM metered_trips WHERE driver_id IS NOT NULL AND start_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (start_time > busy_until + INTERVAL 60 MINUTE)
        OVER (PARTITION BY driver_id ORDER BY start_time) AS shift
    FROM spans
)
SELECT driver_id, min(start_time) AS shift_start, max(ends) AS shift_end, count(*) AS trip_count,
    sum(greatest(epoch_us(ends) - epoch_us(greatest(start_time, busy_until)), 0)) / 6e7 AS busy_minutes,
    sum(finite_revenue) AS total_revenue
FROM numbered
GROUP BY driver_id, shift
