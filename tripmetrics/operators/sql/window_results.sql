-- Aggregated messages with their metrics and how far the sink can use them.
SELECT *,
    entity_type || ':' || entity_id AS cache_key,
    if(json_type(doc, '$.trip_count') LIKE '%INT', try_cast(doc ->> 'trip_count' AS BIGINT), NULL) AS trip_count,
    if(regexp_matches(json_type(doc, '$.avg_duration'), 'INT|DOUBLE'),
        try_cast(doc ->> 'avg_duration' AS DOUBLE), NULL) AS avg_duration,
    if(regexp_matches(json_type(doc, '$.total_distance'), 'INT|DOUBLE'),
        try_cast(doc ->> 'total_distance' AS DOUBLE), NULL) AS total_distance,
    if(regexp_matches(json_type(doc, '$.total_revenue'), 'INT|DOUBLE'),
        try_cast(doc ->> 'total_revenue' AS DOUBLE), NULL) AS total_revenue,
    CASE
        WHEN entity_type IS NULL THEN 'unknown_topic'
        WHEN doc IS NULL THEN 'not_object'
        WHEN entity_id IS NULL THEN 'no_id'
        WHEN trip_count < 0
            OR list_count([trip_count, avg_duration, total_distance, total_revenue])
                < list_count(doc ->> ['trip_count', 'avg_duration', 'total_distance', 'total_revenue'])
            THEN 'bad_metric'
        WHEN trip_count + avg_duration + total_distance + total_revenue IS NULL THEN 'incomplete'
        ELSE 'ok'
    END AS status
FROM logged_messages
WHERE layer = 'aggregated'
