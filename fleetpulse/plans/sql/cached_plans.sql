-- Every plan in the cache.
SELECT server, sql_handle, unnest(plans, recursive := true) FROM plan_cache
