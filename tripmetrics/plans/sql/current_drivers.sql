SELECT driver_id, coalesce(l.vehicle_type, 'unknown') AS vehicle_type, l.row_no,
    count(*) AS row_count, count(DISTINCT d.vehicle_type) AS type_count
FROM last_driver_rows l JOIN drivers d USING (driver_id)
GROUP BY 1, 2, 3
