-- uses: eligible_databases, object_names
WITH consumers AS (SELECT server, captured_at, unnest(memory_consumers, recursive := true) FROM distinct_captures)
SELECT server, captured_at, 'consumer' AS level, consumer_id AS item_id, object_name AS item_name,
       allocated_bytes // 1048576 AS allocated, used_bytes // 1048576 AS used, 'MB' AS unit
FROM consumers LEFT JOIN object_names USING (server, database_id, object_id)
WHERE object_id > 0
UNION ALL
SELECT server, captured_at, 'total', NULL, NULL,
       sum(allocated_bytes)::BIGINT // 1048576, sum(used_bytes)::BIGINT // 1048576, 'MB'
FROM consumers GROUP BY server, captured_at
UNION ALL
SELECT server, captured_at, 'database', database_id, database_name,
       sum(list_sum([table_allocated_kb, index_allocated_kb]))::BIGINT,
       sum(list_sum([table_used_kb, index_used_kb]))::BIGINT, 'KB'
FROM (SELECT server, captured_at, unnest(table_memory, recursive := true) FROM distinct_captures)
JOIN eligible_databases USING (server, captured_at, database_id)
WHERE is_eligible
GROUP BY server, captured_at, database_id, database_name
