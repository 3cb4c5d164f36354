WITH records AS (SELECT DISTINCT trip_id, driver_id, start_time, end_time FROM trips WHERE end_time > start_time)
SELECT a.*, count(*) - 1 AS overlap_count
FROM records a JOIN records b ON a.driver_id = b.driver_id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY ALL
HAVING count(*) > 1
