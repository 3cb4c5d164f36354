SELECT row_number() OVER (ORDER BY start_time NULLS LAST, trip_id) AS position, trip_id, start_time
FROM trips
