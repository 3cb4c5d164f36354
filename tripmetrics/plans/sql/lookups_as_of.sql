WITH contributions AS (
    SELECT entity_type, entity_id, arrived_at, trip_count, total_revenue FROM usable_results
    UNION ALL
    SELECT entity_type, entity_id, NULL, coalesce(trip_count, 0), coalesce(total_revenue, 0) FROM stored_totals
)
SELECT request_id, count(c.trip_count) > 0 AS found, sum(c.trip_count)::BIGINT AS trip_count,
    sum(c.total_revenue) AS total_revenue, max(arrived_at) AS last_update
FROM api_requests r
LEFT JOIN contributions c
    ON c.entity_type = r.entity AND c.entity_id = r.entity_id AND coalesce(arrived_at, '-infinity') <= requested_at
WHERE r.entity_id IS NOT NULL
GROUP BY request_id
