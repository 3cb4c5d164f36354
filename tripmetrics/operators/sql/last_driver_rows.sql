-- Each driver's row with the highest row_no.
SELECT * FROM drivers
WHERE driver_id IS NOT NULL
QUALIFY row_no = max(row_no) OVER (PARTITION BY driver_id)
