SELECT *, row_number() OVER w AS place,
    sum(total_revenue) OVER w / nullif(sum(total_revenue) OVER (), 0) AS cumulative_share
FROM (
    SELECT passenger_id, count(*) AS trip_count, sum(finite_revenue) AS total_revenue
    FROM metered_trips WHERE passenger_id IS NOT NULL GROUP BY 1
)
WINDOW w AS (ORDER BY total_revenue DESC, passenger_id)
