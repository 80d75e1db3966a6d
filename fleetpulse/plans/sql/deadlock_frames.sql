-- uses: deadlock_elements
WITH graphs AS (
    SELECT event_id,
           list(attributes['id']) FILTER (tag = 'victimProcess') AS victims,
           arg_min(attributes, place) FILTER (tag = 'pagelock') AS page_lock,
           arg_min(attributes, place) FILTER (tag = 'keylock') AS key_lock
    FROM deadlock_elements GROUP BY event_id
)
SELECT event_id, process_no, row_number() OVER (PARTITION BY event_id, process_no ORDER BY f.place) AS frame_no,
       f.server, f.event_time,
       p.attributes['id'] AS process_id,
       coalesce(list_contains(victims, p.attributes['id']), false) AS is_victim,
       TRY_CAST(p.attributes['spid'] AS BIGINT) AS spid,
       p.attributes['clientapp'] AS client_app,
       p.attributes['hostname'] AS host_name,
       p.attributes['transactionname'] AS transaction_name,
       TRY_CAST(p.attributes['lasttranstarted'] || 'Z' AS TIMESTAMPTZ) AS transaction_start,
       f.attributes['procname'] AS proc_name,
       TRY_CAST(f.attributes['line'] AS BIGINT) AS line,
       TRY_CAST(f.attributes['stmtstart'] AS BIGINT) AS offset_start,
       TRY_CAST(f.attributes['stmtend'] AS BIGINT) AS offset_end,
       nullif(regexp_replace(lower(f.attributes['sqlhandle']), '^0x', ''), '') AS sql_handle,
       page_lock['objectname'] AS page_lock_object,
       key_lock['objectname'] AS key_lock_object,
       key_lock['indexname'] AS key_lock_index
FROM deadlock_elements f
JOIN deadlock_elements p USING (event_id, process_no)
JOIN graphs USING (event_id)
WHERE f.tag = 'frame' AND p.tag = 'process'
