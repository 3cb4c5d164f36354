SELECT message_id, trip_id, driver_id, passenger_id, h3_region, start_time,
    duration_min::FLOAT AS duration_min, distance_km::FLOAT AS distance_km, price::FLOAT AS price
FROM raw_trips
WHERE reason IS NULL
