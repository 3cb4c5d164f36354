SELECT message_id, entity_type || '_metrics' AS target_table, cache_key, status
FROM window_results
