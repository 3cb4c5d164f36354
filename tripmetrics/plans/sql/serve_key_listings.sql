SELECT request_id, r.entity || ':*' AS pattern, count(cache_key) AS key_count,
    min(cache_key) AS first_key, max(cache_key) AS last_key
FROM api_requests r LEFT JOIN listed_keys k ON k.entity = r.entity AND expires_at > requested_at
WHERE entity_id IS NULL
GROUP BY ALL
