-- Raw and enriched messages with their three measures, and the reason if they are rejected.
SELECT *,
    [
        CASE WHEN json_type(doc, path) = 'BOOLEAN' THEN if((doc ->> path) = 'true', 1, 0)
            ELSE try_cast(doc ->> path AS DOUBLE)
        END
        FOR path IN ['$.duration_min', '$.distance_km', '$.price']
    ] AS readings,
    if(coalesce(doc ->> 'duration_min', '') = '', 0, readings[1]) AS duration_min,
    if(coalesce(doc ->> 'distance_km', '') = '', 0, readings[2]) AS distance_km,
    if(coalesce(doc ->> 'price', '') = '', 0, readings[3]) AS price,
    duration_min::FLOAT::DOUBLE AS minutes,
    distance_km::FLOAT::DOUBLE AS km,
    price::FLOAT::DOUBLE AS revenue,
    CASE
        WHEN doc IS NULL THEN 'not_object'
        WHEN layer = 'raw' AND json_type(doc, '$.driver_id') IN ('ARRAY', 'OBJECT') THEN 'bad_driver_id'
        WHEN duration_min IS NULL THEN 'bad_duration_min'
        WHEN distance_km IS NULL THEN 'bad_distance_km'
        WHEN price IS NULL THEN 'bad_price'
    END AS reason
FROM logged_messages
WHERE layer <> 'aggregated'
