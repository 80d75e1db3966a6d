-- uses: distinct_requests, page_classes
WITH typed AS (
    SELECT server, captured_at, session_id, request_id, wait_type, wait_time, wait_resource,
           CASE WHEN regexp_matches(wait_resource, '^\d+:\d+:\d+') THEN 'PAGE'
                ELSE nullif(regexp_extract(wait_resource, '^([A-Z_]+): ', 1), '') END AS resource_type,
           [TRY_CAST(id AS BIGINT)
            FOR id IN string_split(regexp_extract(wait_resource, '^(?:[A-Z_]+: )?([-\d:]*)', 1), ':')] AS ids
    FROM distinct_requests
    WHERE trim(wait_resource) <> ''
), placed AS (
    SELECT t.*, c AS db,
           CASE WHEN resource_type IN ('FILE', 'PAGE', 'EXTENT', 'RID') THEN ids[2] END AS file_id,
           CASE WHEN resource_type IN ('PAGE', 'EXTENT', 'RID') THEN ids[3] END AS page,
           [u FOR u IN c.allocation_units
            IF resource_type = 'ALLOCATION_UNIT' AND u.allocation_unit_id = ids[2]][1] AS unit,
           [p FOR p IN c.db_partitions
            IF CASE WHEN resource_type IN ('KEY', 'HOBT') THEN p.hobt_id = ids[2]
                    WHEN unit['type'] IN (1, 3) THEN p.hobt_id = unit['container_id']
                    WHEN unit['type'] = 2 THEN p.partition_id = unit['container_id'] END][1] AS part,
           CASE WHEN resource_type = 'OBJECT' THEN ids[2] ELSE part['object_id'] END AS owner_id,
           [o FOR o IN c.objects IF o.object_id = owner_id][1] AS found
    FROM typed t
    LEFT JOIN db_catalog c ON c.server = t.server AND c.database_id = CASE WHEN resource_type IS NOT NULL THEN ids[1] END
)
SELECT server, captured_at, session_id, request_id, wait_type, wait_time, wait_resource, resource_type,
       file_id, page AS page_id, page_class, db.name AS database_name,
       [s.name FOR s IN db.db_schemas IF s.schema_id = found.schema_id][1] AS schema_name,
       found.name AS object_name,
       [i.name FOR i IN db.db_indexes IF i.object_id = owner_id AND i.index_id = part['index_id']][1] AS index_name
FROM placed LEFT JOIN page_classes USING (page)
