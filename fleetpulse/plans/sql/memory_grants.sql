-- uses: distinct_captures, longest_wait_per_task
SELECT server, captured_at, session_id, g.request_id, request_time, grant_time,
       requested_kb / 1024 AS requested_mb, granted_kb / 1024 AS granted_mb, ideal_kb / 1024 AS ideal_mb,
       required_kb / 1024 AS required_mb, used_kb / 1024 AS used_mb, max_used_kb / 1024 AS max_used_mb,
       wait_order, wait_time_ms / 1000 AS wait_time_s, dop, plan_handle, wait_type, wait_ms / 1000 AS wait_duration_s
FROM (SELECT server, captured_at, collector_session_id, unnest(grants, recursive := true) FROM distinct_captures) g
LEFT JOIN (SELECT DISTINCT ON (server, captured_at, session_id) * FROM longest_wait_per_task
           ORDER BY wait_ms DESC NULLS LAST, task_address) USING (server, captured_at, session_id)
WHERE session_id IS DISTINCT FROM collector_session_id
