-- uses: distinct_sessions, distinct_requests, distinct_tasks, collectors, running_statements, longest_wait_per_task
WITH activity AS (
    SELECT server, captured_at, session_id, request_id, is_user_process, last_request_start_time, host_name, login_name,
           s.transaction_isolation_level AS isolation_level, nullif(blocking_session_id, 0) AS blocker_session_id,
           CASE WHEN request_id IS NULL THEN idle.statement ELSE running.statement END AS statement
    FROM distinct_sessions s
    LEFT JOIN statement_cuts idle ON cut_server = server AND cut_handle = most_recent_sql_handle AND offsets = [0, -1]
    LEFT JOIN distinct_requests USING (server, captured_at, session_id)
    LEFT JOIN running_statements running USING (server, captured_at, session_id, request_id)
), blockers AS (
    SELECT DISTINCT ON (server, captured_at, session_id) * REPLACE (session_id AS blocker_session_id)
    FROM activity ORDER BY request_id
), waiters AS (
    SELECT a.*, task_address, wait_type, wait_ms, resource_description
    FROM (FROM activity ANTI JOIN collectors USING (server, captured_at, session_id) WHERE is_user_process) a
    LEFT JOIN distinct_tasks USING (server, captured_at, session_id, request_id)
    LEFT JOIN longest_wait_per_task USING (server, captured_at, task_address)
    WHERE blocker_session_id IS NOT NULL
       OR EXISTS (FROM requests r
                  WHERE r.server = a.server AND r.captured_at = a.captured_at AND r.blocking_session_id = a.session_id)
)
SELECT server, captured_at, w.session_id, w.request_id, task_address, blocker_session_id IS NULL AS is_head_blocker,
       wait_type, coalesce(wait_ms, epoch_ms(captured_at) - epoch_ms(w.last_request_start_time)) AS wait_ms,
       resource_description, w.statement, w.host_name, w.login_name, w.isolation_level, blocker_session_id,
       CASE blocker_session_id WHEN -2 THEN 'orphaned_distributed' WHEN -3 THEN 'deferred_recovery'
                               WHEN -4 THEN 'unknown' END AS blocker_note,
       b.statement AS blocker_statement, b.host_name AS blocker_host_name, b.login_name AS blocker_login_name,
       b.isolation_level AS blocker_isolation_level
FROM waiters w LEFT JOIN blockers b USING (server, captured_at, blocker_session_id)
