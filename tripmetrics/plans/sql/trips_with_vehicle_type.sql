SELECT trip_id, driver_id, passenger_id, start_time, duration_min, distance_km, price,
    vehicle_type, driver_listed, h3_region
FROM metered_trips
