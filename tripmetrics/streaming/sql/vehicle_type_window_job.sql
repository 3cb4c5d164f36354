SELECT entity_id AS vehicle_type, * EXCLUDE (entity_type, entity_id)
FROM arrival_windows
WHERE entity_type = 'vehicle_type'
