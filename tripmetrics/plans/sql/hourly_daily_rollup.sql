SELECT grain, date_trunc(grain, arrived_at) AS period_start, entity_type, entity_id, count(*) AS message_count,
    sum(trip_count)::BIGINT AS trip_count,
    sum(trip_count * avg_duration) / nullif(sum(trip_count), 0) AS avg_duration,
    sum(total_distance) AS total_distance, sum(total_revenue) AS total_revenue
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM usable_results)
GROUP BY ALL
