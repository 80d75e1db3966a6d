-- Every statistics entry in the cache.
SELECT server, sql_handle, text, unnest(stats, recursive := true) FROM plan_cache
