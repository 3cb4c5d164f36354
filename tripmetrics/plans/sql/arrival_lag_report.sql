SELECT date_trunc('hour', arrived_at) AS arrival_hour, count(*) AS message_count,
    count(*) FILTER (seconds < 0) AS early_count, count(*) FILTER (seconds > 3600) AS late_count,
    count(*) FILTER (time_bucket(INTERVAL 5 MINUTE, start_time) <> time_bucket(INTERVAL 5 MINUTE, arrived_at))
        AS moved_count,
    avg(seconds) AS mean_lag, max(seconds) AS max_lag
FROM (SELECT *, (epoch_us(arrived_at) - epoch_us(start_time)) / 1e6 AS seconds FROM logged_messages)
WHERE layer = 'raw' AND start_time IS NOT NULL
GROUP BY ALL
