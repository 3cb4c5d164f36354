WITH RECURSIVE links AS (
    SELECT driver_id, passenger_id FROM trips
    WHERE driver_id IS NOT NULL AND passenger_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT trip_id) >= 5
), reached AS (
    SELECT driver_id, driver_id AS origin FROM links
    UNION
    SELECT b.driver_id, origin FROM reached JOIN links a USING (driver_id) JOIN links b USING (passenger_id)
), members AS (
    SELECT DISTINCT unnest(['driver', 'passenger']) AS entity_type,
        unnest([driver_id, passenger_id]) AS entity_id, group_id
    FROM links JOIN (SELECT driver_id, min(origin) AS group_id FROM reached GROUP BY 1) USING (driver_id)
)
SELECT *, count(*) FILTER (entity_type = 'driver') OVER w AS group_drivers,
    count(*) FILTER (entity_type = 'passenger') OVER w AS group_passengers
FROM members
WINDOW w AS (PARTITION BY group_id)
