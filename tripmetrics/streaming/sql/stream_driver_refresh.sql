-- With a driver file that stays as it is.
SELECT message_id, entity_type, entity_id, start_text AS start_time, duration_min, distance_km, price
FROM raw_trips_by_entity
