SELECT * EXCLUDE (n), (sum(n) OVER (PARTITION BY trip_id))::BIGINT AS copies,
    count(*) OVER (PARTITION BY trip_id) AS versions
FROM (SELECT *, count(*) AS n FROM trips GROUP BY ALL)
QUALIFY 1 = row_number() OVER (
    PARTITION BY trip_id
    ORDER BY price DESC NULLS LAST, driver_id DESC NULLS LAST, passenger_id DESC NULLS LAST,
        start_location_id DESC NULLS LAST, end_location_id DESC NULLS LAST, start_time DESC NULLS LAST,
        end_time DESC NULLS LAST, duration_min DESC NULLS LAST, distance_km DESC NULLS LAST,
        rider_note DESC NULLS LAST
)
