-- Every trip with its vehicle type, its region and its measures at 32-bit precision.
SELECT t.*,
    coalesce(d.vehicle_type, 'unknown') AS vehicle_type,
    d.driver_id IS NOT NULL AS driver_listed,
    coalesce(start_location_id::VARCHAR, 'unknown') AS h3_region,
    coalesce(duration_min::FLOAT::DOUBLE, 0) AS minutes,
    coalesce(distance_km::FLOAT::DOUBLE, 0) AS km,
    coalesce(price::FLOAT::DOUBLE, 0) AS revenue,
    if(isfinite(price), price::FLOAT::DOUBLE, 0) AS finite_revenue
FROM trips t LEFT JOIN last_driver_rows d ON t.driver_id = d.driver_id
