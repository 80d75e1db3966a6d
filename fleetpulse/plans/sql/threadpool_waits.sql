-- uses: task_waits
SELECT server, captured_at,
       row_number() OVER (PARTITION BY server, captured_at ORDER BY wait_duration_ms DESC NULLS LAST, task_address)
           AS sort_position,
       task_address, session_id, wait_duration_ms
FROM task_waits
WHERE wait_type = 'THREADPOOL'
