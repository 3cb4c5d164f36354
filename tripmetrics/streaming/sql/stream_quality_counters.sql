SELECT time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start,
    count(*) AS message_count, count(reason) AS rejected_count,
    count(*) FILTER (reason IS NULL AND (isnan(minutes) OR isnan(km) OR isnan(revenue))) AS nan_count,
    count(*) FILTER (reason IS NULL AND start_time IS NULL) AS bad_time_count,
    count(*) FILTER (reason IS NULL AND NOT driver_listed) AS unlisted_count
FROM raw_trips
GROUP BY ALL
