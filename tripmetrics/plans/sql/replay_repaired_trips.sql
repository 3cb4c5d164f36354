WITH tokens AS (
    SELECT message_id, arrived_at, reason, measure, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM (
        SELECT *, '("(?:duration_min|distance_km|price)"\s*:\s*)" *(-?\d+),(\d\d?) *"' AS measure,
            regexp_extract_all(payload, '(?s)' || measure || '|"(?:[^"\\]|\\.)*"|.') AS tokens
        FROM raw_trips
        WHERE reason IN ('bad_duration_min', 'bad_distance_km', 'bad_price')
    )
), nested AS (
    SELECT *,
        sum((token IN ('{', '['))::INT - (token IN ('}', ']'))::INT)
            OVER (PARTITION BY message_id ORDER BY place) AS depth
    FROM tokens
), repaired AS (
    SELECT message_id, xor(message_id, -9223372036854775807 - 1) AS replay_id, arrived_at, reason,
        string_agg(if(depth = 1, regexp_replace(token, '^' || measure, '\1"\2.\3"'), token), '' ORDER BY place)
            AS payload
    FROM nested
    GROUP BY ALL
)
SELECT * FROM repaired
WHERE list_bool_and([
    json_type(payload, path) = 'BOOLEAN' OR coalesce(payload ->> path, '') = ''
        OR try_cast(payload ->> path AS DOUBLE) IS NOT NULL
    FOR path IN ['$.duration_min', '$.distance_km', '$.price']
])
