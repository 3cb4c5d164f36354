-- Every accepted raw message once under each of its four entities.
SELECT unnest(['driver', 'passenger', 'vehicle_type', 'h3']) AS entity_type,
    unnest([driver_id, passenger_id, vehicle_type, h3_region]) AS entity_id, *
FROM raw_trips
WHERE reason IS NULL
