WITH threads AS (
    SELECT * REPLACE (
               rtrim(status) AS status,
               CASE WHEN rtrim(status) = 'sleeping' THEN 0 ELSE request_id END AS request_id,
               CASE WHEN blocked = spid THEN 0 ELSE blocked END AS blocked),
           rtrim(lastwaittype) = 'CXPACKET' OR waittime <= 0 AS is_blank,
           CASE WHEN NOT is_blank THEN rtrim(lastwaittype) END AS wait_type,
           CASE WHEN NOT is_blank THEN rtrim(waitresource) END AS wait_resource,
           CASE WHEN is_blank THEN 0 ELSE waittime END AS wait_ms
    FROM processes
)
SELECT server, captured_at, spid AS session_id, request_id, status, wait_type, wait_resource, wait_ms, blocked,
       bool_or(rtrim(hostprocess) <> '') OVER request AS is_user_process,
       max(dbid) OVER request AS dbid, max(open_tran) OVER request AS open_tran, max(memusage) OVER request AS memusage,
       max(rtrim(loginame)) OVER request AS loginame, max(rtrim(hostname)) OVER request AS hostname,
       max(rtrim(program_name)) OVER request AS program_name, max(login_time) OVER request AS login_time,
       max(last_batch) OVER request AS last_batch, max(rtrim(sql_handle)) OVER request AS sql_handle,
       max(stmt_start) OVER request AS stmt_start, max(stmt_end) OVER request AS stmt_end
FROM threads
WINDOW request AS (PARTITION BY server, captured_at, spid, request_id)
QUALIFY row_number() OVER (request ORDER BY coalesce(starts_with(wait_type, 'LCK_'), false) DESC, wait_ms DESC,
                                            blocked DESC, ecid, wait_type, wait_resource, status) = 1
