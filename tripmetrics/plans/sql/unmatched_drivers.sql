SELECT driver_id, if(driver_listed, 'no_type', 'unlisted') AS reason, count(*) AS trip_count,
    sum(revenue) AS total_revenue, min(start_time) AS first_trip, max(start_time) AS last_trip
FROM metered_trips ANTI JOIN (SELECT * FROM last_driver_rows WHERE vehicle_type IS NOT NULL) USING (driver_id)
WHERE driver_id IS NOT NULL
GROUP BY ALL
