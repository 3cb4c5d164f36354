SELECT message_id, arrived_at, reason, payload
FROM raw_trips
WHERE reason IS NOT NULL
