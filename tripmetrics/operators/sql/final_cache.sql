-- The cache entries that are alive once all aggregated messages have been applied.
WITH writes AS (
    SELECT cache_key, NULL AS arrived_at, NULL AS message_id, expires_at, start_text,
        coalesce(trip_count, 0) AS n, coalesce(avg_duration, 0) AS minutes,
        coalesce(total_distance, 0) AS km, coalesce(total_revenue, 0) AS revenue
    FROM cached_metrics
    UNION ALL
    SELECT cache_key, arrived_at, message_id, arrived_at + INTERVAL 24 HOUR, start_text,
        trip_count, avg_duration, total_distance, total_revenue
    FROM window_results WHERE status = 'ok'
), ordered AS (
    SELECT *, row_number() OVER w AS step, coalesce(lag(expires_at) OVER w <= arrived_at, true) AS afresh
    FROM writes WINDOW w AS (PARTITION BY cache_key ORDER BY arrived_at NULLS FIRST, message_id)
), last_life AS (
    SELECT * FROM ordered QUALIFY step >= max(if(afresh, step, 0)) OVER (PARTITION BY cache_key)
)
SELECT cache_key, sum(n)::BIGINT AS trip_count,
    list_reduce(
        list([n, minutes] ORDER BY step),
        lambda a, b: [a[1] + b[1], if(a[1] + b[1] = 0, 0, (a[1] * a[2] + b[1] * b[2]) / (a[1] + b[1]))]
    )[2] AS avg_duration,
    sum(km) AS total_distance, sum(revenue) AS total_revenue,
    if(count(*) = 1, max(start_text), NULL) AS start_time, arg_max(expires_at, step) AS expires_at
FROM last_life
GROUP BY cache_key
HAVING arg_max(expires_at, step) > (SELECT coalesce(max(arrived_at), '-infinity') FROM aggregated_messages)
