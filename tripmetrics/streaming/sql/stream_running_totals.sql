SELECT entity_type, entity_id, count(*) AS trip_count, avg(minutes) AS avg_duration,
    sum(km) AS total_distance, sum(revenue) AS total_revenue, max(arrived_at) AS last_update
FROM enriched_trips
GROUP BY ALL
