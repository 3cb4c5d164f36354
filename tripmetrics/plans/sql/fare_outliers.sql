WITH priced AS (
    SELECT *, floor(distance_km) AS whole_km FROM metered_trips
    WHERE isfinite(price) AND price > 0 AND isfinite(distance_km) AND distance_km > 0
), peers AS (
    SELECT vehicle_type, whole_km, list(price ORDER BY price) AS prices,
        prices[(count(*) + 3) // 4] AS q1, prices[(3 * count(*) + 3) // 4] AS q3
    FROM priced GROUP BY 1, 2
)
SELECT trip_id, vehicle_type, distance_km, price, q3 + 3 * (q3 - q1) AS fence
FROM priced JOIN peers USING (vehicle_type, whole_km)
WHERE price - fence > 0.005
