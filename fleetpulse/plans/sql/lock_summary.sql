-- uses: page_classes
WITH parsed AS (
    SELECT *, rtrim(resource_description) AS description, resource_associated_entity_id AS entity,
           CASE WHEN resource_type = 'OBJECT' THEN entity
                ELSE TRY_CAST(regexp_extract(description, 'object_id = (-?\d+)', 1) AS BIGINT) END AS object_id,
           CASE WHEN resource_type IN ('PAGE', 'KEY', 'RID', 'HOBT') THEN entity END AS hobt_id,
           CASE WHEN resource_type = 'ALLOCATION_UNIT' THEN entity END AS allocation_unit_id,
           CASE WHEN resource_type IN ('FILE', 'PAGE', 'EXTENT', 'RID')
                THEN TRY_CAST(split_part(description, ':', 1) AS BIGINT) END AS file_id,
           CASE WHEN resource_type IN ('PAGE', 'EXTENT', 'RID')
                THEN TRY_CAST(split_part(description, ':', 2) AS BIGINT) END AS page,
           TRY_CAST(regexp_extract(description, 'index_id or stats_id = (-?\d+)', 1) AS BIGINT) AS index_id,
           TRY_CAST(regexp_extract(description, 'schema_id = (-?\d+)', 1) AS BIGINT) AS schema_id,
           TRY_CAST(regexp_extract(description, 'principal_id = (-?\d+)', 1) AS BIGINT) AS principal_id
    FROM lock_requests
)
SELECT server, captured_at, request_session_id AS session_id, request_request_id AS request_id,
       resource_database_id AS database_id,
       resource_type || CASE WHEN resource_subtype = '' THEN '' ELSE '.' || resource_subtype END AS lock_type,
       object_id, file_id, page_class, hobt_id, allocation_unit_id, index_id, schema_id, principal_id,
       CASE WHEN description <> ''
             AND list_count([object_id, file_id, hobt_id, allocation_unit_id, index_id, schema_id, principal_id]) = 0
            THEN description END AS resource_description,
       request_mode, request_status, count(*) AS locks
FROM parsed LEFT JOIN page_classes USING (page)
GROUP BY ALL
