SELECT entity_id AS driver_id, * EXCLUDE (entity_type, entity_id)
FROM arrival_windows
WHERE entity_type = 'driver'
