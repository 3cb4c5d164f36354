WITH seen AS (
    SELECT entity_id AS driver_id, arrived_at,
        arrived_at > lag(arrived_at) OVER (PARTITION BY entity_id ORDER BY arrived_at) + INTERVAL 30 MINUTE AS after_gap
    FROM logged_messages
    WHERE layer = 'enriched' AND entity_type = 'driver' AND entity_id IS NOT NULL
)
SELECT driver_id, min(arrived_at) AS session_start, max(arrived_at) AS last_seen, count(*) AS message_count,
    max(arrived_at) + INTERVAL 30 MINUTE >= (SELECT max(arrived_at) FROM seen) AS still_open
FROM (SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY driver_id ORDER BY arrived_at) AS gaps FROM seen)
GROUP BY driver_id, gaps
