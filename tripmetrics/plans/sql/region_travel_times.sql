WITH RECURSIVE legs AS (
    SELECT start_location_id AS origin_id, end_location_id AS destination_id, avg(duration_min) AS minutes
    FROM trips
    WHERE start_location_id <> end_location_id AND isfinite(duration_min) AND duration_min > 0
    GROUP BY ALL
), hops AS (
    SELECT * FROM legs UNION SELECT destination_id, destination_id, 0 FROM legs
), chains AS (
    SELECT *, true AS improved FROM legs
    UNION ALL
    SELECT * FROM (
        SELECT c.origin_id, h.destination_id, min(c.minutes + h.minutes),
            coalesce(min(c.minutes + h.minutes) < min(c.minutes) FILTER (h.minutes = 0), true) AS shorter
        FROM chains c JOIN hops h ON c.destination_id = h.origin_id
        GROUP BY 1, 2
    ) QUALIFY bool_or(shorter) OVER ()
)
SELECT origin_id, destination_id, min(c.minutes) AS best_minutes, min(l.minutes) AS direct_minutes
FROM chains c LEFT JOIN legs l USING (origin_id, destination_id)
WHERE origin_id <> destination_id
GROUP BY ALL
