WITH rides AS (
    SELECT passenger_id, date_trunc('week', start_time)::DATE AS monday,
        min(monday) OVER (PARTITION BY passenger_id) AS cohort_week
    FROM trips WHERE passenger_id IS NOT NULL AND start_time IS NOT NULL
)
SELECT cohort_week, ((monday - cohort_week) // 7)::INTEGER AS weeks_later,
    count(DISTINCT passenger_id) AS active_passengers, cohort_size, active_passengers / cohort_size AS retention
FROM rides
JOIN (SELECT cohort_week, count(DISTINCT passenger_id) AS cohort_size FROM rides GROUP BY 1) USING (cohort_week)
GROUP BY 1, 2, 4
