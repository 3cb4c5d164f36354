WITH gaps AS (
    SELECT *, coalesce(lag(arrived_at) OVER w + INTERVAL 24 HOUR <= arrived_at, true) AS afresh
    FROM window_results WHERE status = 'ok' WINDOW w AS (PARTITION BY cache_key ORDER BY arrived_at)
)
SELECT cache_key, generation, min(arrived_at) AS first_write, max(arrived_at) + INTERVAL 24 HOUR AS expires_at,
    count(*) AS message_count, sum(trip_count)::BIGINT AS trip_count, sum(total_revenue) AS total_revenue
FROM (
    SELECT *, (sum(afresh::INTEGER) OVER (PARTITION BY cache_key ORDER BY arrived_at))::BIGINT AS generation FROM gaps
)
GROUP BY cache_key, generation
