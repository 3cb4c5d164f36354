SELECT hour_start, (row_number() OVER (PARTITION BY hour_start ORDER BY trip_count DESC, h3_region))::INTEGER AS place,
    h3_region, trip_count
FROM (
    SELECT date_trunc('hour', arrived_at) AS hour_start, entity_id AS h3_region, sum(trip_count)::BIGINT AS trip_count
    FROM window_results r
    WHERE entity_type = 'h3' AND entity_id IS NOT NULL AND r.trip_count >= 0
    GROUP BY 1, 2
)
QUALIFY place <= 5
