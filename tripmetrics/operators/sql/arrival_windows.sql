-- Metrics per entity and five minutes of arrival.
SELECT entity_type, entity_id,
    time_bucket(INTERVAL 5 MINUTE, arrived_at) AS window_start, window_start + INTERVAL 5 MINUTE AS window_end,
    count(*) AS trip_count, avg(minutes) AS avg_duration,
    sum(km) AS total_distance, sum(revenue) AS total_revenue, min(start_time) AS start_time
FROM enriched_trips
GROUP BY 1, 2, 3
