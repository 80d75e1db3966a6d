-- uses: task_waits, database_names, object_names
WITH entries AS (
    SELECT *, nullif(split_part(trim(description), ' ', 1), '') AS lock_type,
           map_from_entries([(name, nullif(split_part(split_part(description, ' ' || name || '=', 2), ' ', 1), ''))
                             FOR name IN ['dbid', 'objid', 'fileid', 'associatedObjectId', 'hobtid', 'hash', 'subresource']
           ]) AS fields
    FROM task_waits w
    WHERE starts_with(wait_type, 'LCK_')
      AND EXISTS (FROM processes p WHERE p.server = w.server AND p.captured_at = w.captured_at
                                     AND p.spid = w.session_id AND p.blocked = w.blocking_session_id)
), resources AS (
    SELECT server, captured_at, session_id, lock_type, TRY_CAST(fields['dbid'] AS BIGINT) AS database_id,
           TRY_CAST(CASE WHEN lock_type = 'objectlock' THEN fields['objid'] END AS BIGINT) AS object_id,
           TRY_CAST(CASE WHEN lock_type = 'filelock' THEN fields['fileid'] END AS BIGINT) AS file_id,
           TRY_CAST(CASE WHEN lock_type IN ('pagelock', 'extentlock', 'ridlock') THEN fields['associatedObjectId']
                         WHEN lock_type IN ('keylock', 'hobtlock', 'allocunitlock') THEN fields['hobtid']
                    END AS BIGINT) AS hobt_id,
           CASE WHEN lock_type = 'applicationlock' THEN fields['hash'] END AS applock_hash,
           CASE WHEN lock_type = 'metadatalock' THEN fields['subresource'] END AS metadata_resource,
           wait_duration_ms
    FROM entries
)
SELECT r.* EXCLUDE (wait_duration_ms), database_name, schema_name, object_name,
       count(*) AS waits, max(wait_duration_ms) AS max_wait_ms
FROM resources r
LEFT JOIN database_names USING (server, database_id)
LEFT JOIN (SELECT server, database_id, unnest(db_partitions, recursive := true) FROM db_catalog) p
    USING (server, database_id, hobt_id)
LEFT JOIN object_names o
    ON o.server = r.server AND o.database_id = r.database_id AND o.object_id = coalesce(r.object_id, p.object_id)
GROUP BY ALL
