SELECT h3_region,
    (row_number() OVER (PARTITION BY h3_region ORDER BY sum(finite_revenue) DESC, driver_id))::INTEGER AS place,
    driver_id, count(*) AS trip_count, sum(finite_revenue) AS total_revenue
FROM metered_trips
WHERE driver_id IS NOT NULL
GROUP BY h3_region, driver_id
QUALIFY place <= 10
