-- The messages of all layers. doc is the payload if that is a JSON object.
SELECT *,
    if(try(json_type(payload)) = 'OBJECT', payload, NULL) AS doc,
    nullif(regexp_extract(topic, '^' || layer || '\.(driver|passenger|vehicle_type|h3)$', 1), '') AS entity_type,
    CASE entity_type
        WHEN 'driver' THEN doc ->> 'driver_id'
        WHEN 'passenger' THEN doc ->> 'passenger_id'
        WHEN 'vehicle_type' THEN doc ->> 'vehicle_type'
        WHEN 'h3' THEN doc ->> 'h3_region'
    END AS entity_id,
    doc ->> 'start_time' AS start_text,
    CASE WHEN regexp_full_match(start_text, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        THEN try_cast(start_text AS TIMESTAMP)
    END AS start_time
FROM (
    SELECT 'raw' AS layer, * FROM trip_messages
    UNION ALL BY NAME SELECT 'enriched' AS layer, * FROM enriched_messages
    UNION ALL BY NAME SELECT 'aggregated' AS layer, * FROM aggregated_messages
)
