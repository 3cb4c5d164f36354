-- Raw messages with their ids and vehicle type.
SELECT m.* EXCLUDE (entity_type, entity_id),
    if(json_type(doc, '$.trip_id') LIKE '%INT', try_cast(doc ->> 'trip_id' AS BIGINT), NULL) AS trip_id,
    coalesce(doc ->> 'driver_id', 'unknown') AS driver_id,
    coalesce(doc ->> 'passenger_id', 'unknown') AS passenger_id,
    coalesce(doc ->> 'start_location_id', 'unknown') AS h3_region,
    coalesce(d.vehicle_type, 'unknown') AS vehicle_type,
    d.row_no IS NOT NULL AS driver_listed
FROM measured_messages m LEFT JOIN last_driver_rows d ON d.driver_id = (doc ->> 'driver_id')
WHERE layer = 'raw'
