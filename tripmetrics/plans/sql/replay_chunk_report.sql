WITH starts AS (SELECT range(min(start_time), max(start_time), INTERVAL 5 MINUTE) AS times FROM trips),
chunks AS (SELECT generate_subscripts(times, 1) - 1 AS chunk_id, unnest(times) AS chunk_start FROM starts)
SELECT c.chunk_id, c.chunk_start, c.chunk_start + INTERVAL 5 MINUTE AS chunk_end, count(trip_id) AS row_count,
    first(trip_id ORDER BY start_time, trip_id) AS first_trip_id, min(start_time) AS first_start_time
FROM chunks c LEFT JOIN replayed_trips t ON c.chunk_start = t.chunk_start
GROUP BY ALL
