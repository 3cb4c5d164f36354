WITH counts AS (
    SELECT {
        'row_count': count(*),
        'null_count': count(*) - count(COLUMNS(*)),
        'nan_count': count(if(typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR LIKE '%nan', 1, NULL)),
        'negative_count':
            count(if(typeof(COLUMNS(*)) <> 'VARCHAR' AND try_cast(COLUMNS(*)::VARCHAR AS DOUBLE) < 0, 1, NULL)),
        'blank_count': count(if(regexp_full_match(COLUMNS(*)::VARCHAR, ' *'), 1, NULL)),
        'distinct_count': count(DISTINCT COLUMNS(*))
    } AS '\0'
    FROM trips
)
SELECT column_name, unnest(profile) FROM counts UNPIVOT (profile FOR column_name IN (COLUMNS(*)))
