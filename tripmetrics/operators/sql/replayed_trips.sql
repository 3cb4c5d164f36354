-- The trips that a replay sends, with their chunk.
SELECT trips.*,
    (epoch_us(start_time) - epoch_us(first_start)) // 300000000 AS chunk_id,
    first_start + to_minutes(5 * chunk_id) AS chunk_start
FROM trips, (SELECT min(start_time) AS first_start, max(start_time) AS last_start FROM trips)
WHERE chunk_start < last_start
