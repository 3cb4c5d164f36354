-- Every listed entity with each cache entry that its pattern matches. GLOB negates a set by ! and
-- matches bytes, so this holds for patterns whose sets are closed and whose ? stands for ASCII.
SELECT entity, cache_key, expires_at
FROM (SELECT DISTINCT entity FROM api_requests WHERE entity_id IS NULL)
JOIN cache_entries ON cache_key GLOB (replace(entity, '[^', '[!') || ':*')
