-- uses: distinct_requests, distinct_sessions, distinct_tasks, collectors, latest_cpu_sample, database_names
-- uses: running_statements, batch_objects, agent_job_sessions
WITH temp_space AS (
    SELECT server, captured_at, session_id, request_id,
           sum(coalesce(user_alloc, 0) + coalesce(internal_alloc, 0))::BIGINT AS temp_pages
    FROM distinct_tasks GROUP BY ALL
), log_use AS (
    SELECT server, captured_at, instance_name AS database_name, cntr_value AS log_used_pct
    FROM (SELECT server, captured_at, unnest(counters, recursive := true) FROM distinct_captures)
    WHERE counter_name = 'Percent Log Used'
), blockers AS (
    SELECT DISTINCT ON (server, captured_at, session_id)
           server, captured_at, session_id AS blocking_session_id, statement AS blocker_statement
    FROM running_statements ORDER BY request_id
)
SELECT server, captured_at, session_id, request_id, r.status, start_time,
       greatest(epoch_ms(captured_at) - epoch_ms(start_time), 0) AS elapsed_ms,
       coalesce(blocking_session_id, 0) AS blocking_session_id, wait_type, wait_time, r.cpu_time, r.reads, r.writes,
       temp_pages, percent_complete, total_pct, server_pct, database_name, log_used_pct,
       schema_name || '.' || object_name AS object_name, statement, blocker_statement, host_name, login_name,
       program_label
FROM distinct_requests r
JOIN (FROM distinct_sessions ANTI JOIN collectors USING (server, captured_at, session_id))
    USING (server, captured_at, session_id)
JOIN temp_space USING (server, captured_at, session_id, request_id)
JOIN running_statements USING (server, captured_at, session_id, request_id)
JOIN agent_job_sessions USING (server, captured_at, session_id)
LEFT JOIN latest_cpu_sample USING (server, captured_at)
LEFT JOIN database_names USING (server, database_id)
LEFT JOIN log_use USING (server, captured_at, database_name)
LEFT JOIN (FROM batch_objects WHERE is_own_database) USING (server, sql_handle)
LEFT JOIN blockers USING (server, captured_at, blocking_session_id)
WHERE r.status IN ('running', 'runnable', 'suspended', 'rollback')
  AND coalesce(wait_type, '') NOT IN ('WAITFOR', 'SP_SERVER_DIAGNOSTICS_SLEEP', 'TRACEWRITE', 'BROKER_RECEIVE_WAITFOR')
