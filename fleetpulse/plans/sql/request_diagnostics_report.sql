-- uses: distinct_requests, distinct_sessions, distinct_tasks, distinct_captures, collectors, database_names
-- uses: running_statements, batch_plans
WITH grants AS (
    SELECT server, captured_at, session_id, request_id, max(requested_kb) AS requested_kb, max(granted_kb) AS granted_kb,
           max(coalesce(wait_time_ms, epoch_ms(grant_time) - epoch_ms(request_time))) AS grant_wait_ms
    FROM (SELECT server, captured_at, unnest(grants, recursive := true) FROM distinct_captures) GROUP BY ALL
), temp_space AS (
    SELECT server, captured_at, session_id,
           sum(coalesce(user_alloc, 0) - coalesce(user_dealloc, 0))::BIGINT * 8 // 1024 AS user_temp_mb,
           sum(coalesce(internal_alloc, 0) - coalesce(internal_dealloc, 0))::BIGINT * 8 // 1024 AS internal_temp_mb
    FROM (FROM distinct_sessions UNION ALL BY NAME FROM distinct_tasks) GROUP BY ALL
)
SELECT server, captured_at, session_id, request_id, database_name, r.status, total_elapsed_time, r.cpu_time,
       r.logical_reads * 8 // 1024 AS logical_reads_mb, captured_at + to_milliseconds(estimated_completion_time) AS eta,
       wait_type, wait_resource,
       r.transaction_isolation_level || '-' || CASE r.transaction_isolation_level
           WHEN 0 THEN 'Unspecified' WHEN 1 THEN 'ReadUncommitted' WHEN 2 THEN 'ReadCommitted'
           WHEN 3 THEN 'RepeatableRead' WHEN 4 THEN 'Serializable' WHEN 5 THEN 'Snapshot' ELSE 'UNKNOWN'
       END AS isolation_label,
       requested_kb, granted_kb, grant_wait_ms, user_temp_mb, internal_temp_mb, g.name AS workload_group, statement,
       query_plan
FROM distinct_requests r
JOIN (FROM distinct_sessions ANTI JOIN collectors USING (server, captured_at, session_id) WHERE is_user_process)
    USING (server, captured_at, session_id)
JOIN temp_space USING (server, captured_at, session_id)
JOIN running_statements USING (server, captured_at, session_id, request_id)
LEFT JOIN grants USING (server, captured_at, session_id, request_id)
LEFT JOIN (SELECT server, captured_at, unnest(workload_groups, recursive := true) FROM distinct_captures) g
    USING (server, captured_at, group_id)
LEFT JOIN database_names USING (server, database_id)
LEFT JOIN batch_plans USING (server, sql_handle, plan_handle)
