-- uses: lock_summary
WITH placed AS (
    SELECT l.*, c AS db,
           [u FOR u IN c.allocation_units IF u.allocation_unit_id = l.allocation_unit_id][1] AS unit,
           [p FOR p IN c.db_partitions
            IF CASE WHEN l.hobt_id IS NOT NULL THEN p.hobt_id = l.hobt_id
                    WHEN unit['type'] IN (1, 3) THEN p.hobt_id = unit['container_id']
                    WHEN unit['type'] = 2 THEN p.partition_id = unit['container_id'] END][1] AS part,
           coalesce(l.object_id, part['object_id']) AS owner_id,
           coalesce(l.index_id, part['index_id']) AS owner_index_id,
           [o FOR o IN c.objects IF o.object_id = owner_id][1] AS found
    FROM lock_summary l LEFT JOIN db_catalog c ON c.server = l.server AND c.database_id = l.database_id
)
SELECT server, captured_at, session_id, request_id, db.name AS database_name,
       [s.name FOR s IN db.db_schemas IF s.schema_id = coalesce(schema_id, found.schema_id)][1] AS schema_name,
       found.name AS object_name,
       [i.name FOR i IN db.db_indexes IF i.object_id = owner_id AND i.index_id = owner_index_id][1] AS index_name,
       [p.name FOR p IN db.db_principals IF p.principal_id = principal_id][1] AS principal_name,
       lock_type, page_class, resource_description, request_mode, request_status, sum(locks)::BIGINT AS locks
FROM placed
GROUP BY ALL
