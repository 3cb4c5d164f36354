SELECT entity_id AS h3_region, * EXCLUDE (entity_type, entity_id)
FROM arrival_windows
WHERE entity_type = 'h3'
