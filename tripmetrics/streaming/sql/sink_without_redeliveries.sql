SELECT entity_type, entity_id,
    sum(if(delivery = 1, trip_count, 0))::BIGINT AS trip_count,
    sum(if(delivery = 1, total_revenue, 0)) AS total_revenue,
    count(*) FILTER (delivery > 1) AS dropped_messages, sum(if(delivery > 1, r.trip_count, 0))::BIGINT AS dropped_trips
FROM (SELECT *, row_number() OVER (PARTITION BY topic, payload) AS delivery FROM usable_results) r
GROUP BY 1, 2
