-- uses: object_names
-- The object that a cached batch's id, or else its absolute value, stands for in each database of its server.
SELECT b.server, b.sql_handle, o.database_id, o.schema_name, o.object_name,
       o.database_id = b.database_id AS is_own_database
FROM plan_cache b
JOIN object_names o ON o.server = b.server AND o.object_id IN (b.object_id, abs(b.object_id))
QUALIFY row_number() OVER (PARTITION BY b.server, b.sql_handle, o.database_id ORDER BY o.object_id <> b.object_id) = 1
