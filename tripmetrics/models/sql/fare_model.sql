-- Each slope is that of the price on what is left of its input once the other input is regressed out.
WITH priced AS (
    SELECT vehicle_type, distance_km, duration_min, price,
        distance_km - duration_min * regr_slope(distance_km, duration_min) OVER w AS own_km,
        duration_min - distance_km * regr_slope(duration_min, distance_km) OVER w AS own_minutes
    FROM metered_trips
    WHERE duration_min > 0 AND duration_min <= 90
        AND isfinite(distance_km) AND distance_km > 0 AND isfinite(price) AND price > 0
    WINDOW w AS (PARTITION BY vehicle_type)
), slopes AS (
    SELECT vehicle_type, regr_slope(price, own_km) AS per_km, regr_slope(price, own_minutes) AS per_minute
    FROM priced WHERE isfinite(own_km + own_minutes)
    GROUP BY 1 HAVING abs(corr(distance_km, duration_min)) < 1 - 1e-11
)
SELECT vehicle_type, count(*) AS trip_count,
    avg(price - per_km * distance_km - per_minute * duration_min) AS base_fare, per_km, per_minute,
    stddev_pop(price - per_km * distance_km - per_minute * duration_min) AS rmse
FROM priced LEFT JOIN slopes USING (vehicle_type)
GROUP BY ALL
HAVING count(*) >= 30
