WITH contributions AS (
    SELECT entity_type, entity_id, trip_count AS n, avg_duration AS minutes, total_distance AS km,
        total_revenue AS revenue
    FROM usable_results
    UNION ALL
    SELECT entity_type, entity_id, coalesce(trip_count, 0), coalesce(avg_duration, 0),
        coalesce(total_distance, 0), coalesce(total_revenue, 0)
    FROM stored_totals SEMI JOIN usable_results USING (entity_type, entity_id)
)
SELECT entity_type, entity_id, sum(n)::BIGINT AS trip_count,
    if(count(*) = 1, max(minutes), sum(n * minutes) / nullif(sum(n), 0)) AS avg_duration,
    sum(km) AS total_distance, sum(revenue) AS total_revenue
FROM contributions GROUP BY ALL
UNION ALL BY NAME
SELECT * FROM stored_totals ANTI JOIN usable_results USING (entity_type, entity_id)
