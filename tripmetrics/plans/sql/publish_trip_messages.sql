SELECT chunk_id, chunk_start, trip_id, driver_id, passenger_id, start_location_id, end_location_id,
    replace(strftime(start_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS start_time,
    replace(strftime(end_time, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS end_time,
    duration_min, distance_km, price, rider_note
FROM replayed_trips
