-- uses: eligible_databases, object_names
WITH own AS (
    FROM (SELECT server, captured_at, unnest(triggers, recursive := true) FROM distinct_captures) WHERE NOT is_shipped
)
SELECT server, captured_at, database_id, trigger_id, 'table' AS trigger_scope, name AS trigger_name, database_name,
       schema_name, object_name AS table_name, CASE WHEN is_instead_of THEN 'INSTEAD_OF' ELSE 'AFTER' END AS timing,
       is_disabled
FROM own JOIN eligible_databases USING (server, captured_at, database_id) JOIN object_names USING (server, database_id)
WHERE is_eligible AND object_id = parent_id AND object_type = 'U' AND schema_name IS NOT NULL
UNION ALL
SELECT server, captured_at, database_id, trigger_id, 'server', name, NULL, NULL, NULL, NULL, is_disabled
FROM own WHERE database_id = 0 AND NOT is_disabled
