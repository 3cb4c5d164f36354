-- Every trip once under each of its four entities.
SELECT unnest(['driver', 'passenger', 'vehicle_type', 'h3']) AS entity_type,
    unnest([coalesce(driver_id, 'unknown'), coalesce(passenger_id, 'unknown'), vehicle_type, h3_region]) AS entity_id,
    start_time, minutes, km, revenue
FROM metered_trips
