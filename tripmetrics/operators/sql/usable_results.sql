-- The window results that the lifetime tables take, with missing metrics as 0.
SELECT * REPLACE (
    coalesce(trip_count, 0) AS trip_count, coalesce(avg_duration, 0) AS avg_duration,
    coalesce(total_distance, 0) AS total_distance, coalesce(total_revenue, 0) AS total_revenue
)
FROM window_results
WHERE status IN ('ok', 'incomplete')
