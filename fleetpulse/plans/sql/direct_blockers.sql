-- uses: executing_requests_report
SELECT server, captured_at, session_id, request_id, nullif(blocking_session_id, 0) AS blocking_session_id,
       waiters > 0 AS is_blocker, nullif(waiters, 0) AS direct_waiters, elapsed_ms, wait_type, wait_time,
       row_number() OVER (PARTITION BY server, captured_at ORDER BY elapsed_ms DESC, session_id, request_id)
           AS sort_position
FROM (SELECT *, (SELECT count(*) FROM executing_requests_report w
                 WHERE w.server = e.server AND w.captured_at = e.captured_at
                   AND nullif(w.blocking_session_id, 0) = e.session_id) AS waiters
      FROM executing_requests_report e)
WHERE blocking_session_id <> 0 OR waiters > 0
