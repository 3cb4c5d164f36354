SELECT request_id, count(*) AS update_count, min(arrived_at) AS next_update
FROM api_requests r
JOIN window_results u ON u.entity_type = r.entity AND u.entity_id = r.entity_id
    AND arrived_at > requested_at AND arrived_at <= requested_at + INTERVAL 5 MINUTE
GROUP BY request_id
