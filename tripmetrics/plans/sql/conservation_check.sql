WITH topics AS (
    SELECT date_trunc('hour', coalesce(start_time, arrived_at)) AS trip_hour, entity_type,
        count(*) AS n, sum(if(isfinite(revenue), revenue, 0)) AS revenue
    FROM enriched_trips GROUP BY ALL
)
SELECT trip_hour,
    max(if(entity_type = 'driver', n, 0)) AS driver_trips,
    max(if(entity_type = 'passenger', n, 0)) AS passenger_trips,
    max(if(entity_type = 'vehicle_type', n, 0)) AS vehicle_type_trips,
    max(if(entity_type = 'h3', n, 0)) AS h3_trips,
    if(count(*) = 4, max(revenue) - min(revenue), greatest(max(revenue), 0) - least(min(revenue), 0)) AS revenue_gap,
    count(*) = 4 AND min(n) = max(n) AND revenue_gap < 0.005 AS balanced
FROM topics
GROUP BY trip_hour
