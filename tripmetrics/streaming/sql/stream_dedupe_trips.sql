SELECT trip_id, message_id, arrived_at, payload
FROM raw_trips
WHERE trip_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY arrived_at, message_id) = 1
