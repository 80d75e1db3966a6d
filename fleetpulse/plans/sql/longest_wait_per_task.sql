-- uses: task_waits
SELECT server, captured_at, task_address, session_id, request_id, wait_type, wait_duration_ms AS wait_ms,
       blocking_session_id, resource_description, count(*) OVER task AS wait_entries
FROM task_waits
WINDOW task AS (PARTITION BY server, captured_at, task_address)
QUALIFY row_number() OVER (task ORDER BY wait_duration_ms DESC NULLS LAST, wait_type NULLS LAST,
                                         resource_description NULLS LAST, blocking_session_id NULLS LAST) = 1
