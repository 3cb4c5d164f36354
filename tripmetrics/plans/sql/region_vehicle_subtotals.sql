SELECT grain, if(grain LIKE 'region%', h3_region, '*') AS h3_region,
    if(grain LIKE '%vehicle', vehicle_type, '*') AS vehicle_type,
    count(*) AS trip_count, avg(if(isfinite(minutes), minutes, 0)) AS avg_duration,
    sum(if(isfinite(km), km, 0)) AS total_distance, sum(finite_revenue) AS total_revenue
FROM (SELECT *, unnest(['region_vehicle', 'region', 'vehicle', 'all']) AS grain FROM metered_trips)
GROUP BY 1, 2, 3
