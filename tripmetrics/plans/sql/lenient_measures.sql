SELECT message_id, coalesce(readings[1], 0) AS duration_min, coalesce(readings[2], 0) AS distance_km,
    coalesce(readings[3], 0) AS price, (3 - list_count(readings))::INTEGER AS defaulted
FROM measured_messages
WHERE layer = 'raw' AND doc IS NOT NULL
