SELECT entity_id AS passenger_id, * EXCLUDE (entity_type, entity_id)
FROM arrival_windows
WHERE entity_type = 'passenger'
