-- Cache entries with their entity and payload fields.
SELECT *,
    split_part(cache_key, ':', 1) AS entity_type,
    if(contains(cache_key, ':'), substr(cache_key, strpos(cache_key, ':') + 1), NULL) AS entity_id,
    if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS doc,
    if(json_type(doc, '$.trip_count') LIKE '%INT', try_cast(doc ->> 'trip_count' AS BIGINT), NULL) AS trip_count,
    if(regexp_matches(json_type(doc, '$.avg_duration'), 'INT|DOUBLE'),
        try_cast(doc ->> 'avg_duration' AS DOUBLE), NULL) AS avg_duration,
    if(regexp_matches(json_type(doc, '$.total_distance'), 'INT|DOUBLE'),
        try_cast(doc ->> 'total_distance' AS DOUBLE), NULL) AS total_distance,
    if(regexp_matches(json_type(doc, '$.total_revenue'), 'INT|DOUBLE'),
        try_cast(doc ->> 'total_revenue' AS DOUBLE), NULL) AS total_revenue,
    doc ->> 'start_time' AS start_text
FROM cache_entries
