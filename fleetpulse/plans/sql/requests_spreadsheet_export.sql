-- uses: executing_requests_report
SELECT server, captured_at, session_id, request_id,
       concat(session_id,
              CASE WHEN is_blocked THEN '(' || blocking_session_id || ')' END,
              CASE WHEN NOT is_blocking AND percent_complete <> 0
                   THEN ' // PC= ' || percent_complete::VARCHAR::DECIMAL(18, 3) || '%' END,
              CASE WHEN is_blocked OR is_blocking THEN ' *' END) AS session_label,
       total_pct || '/' || server_pct AS cpu_label,
       database_name || ' (' || log_used_pct || ')' AS database_label,
       (elapsed_ms // 86400000) || strftime(make_timestamp(elapsed_ms * 1000), ':%H:%M:%S') AS elapsed,
       '"' || replace(statement, chr(13), ' ') || '"' AS sql_text
FROM (SELECT *, blocking_session_id > 0 AS is_blocked,
             EXISTS (FROM executing_requests_report w
                     WHERE w.server = e.server AND w.captured_at = e.captured_at
                       AND w.blocking_session_id > 0 AND w.blocking_session_id = e.session_id) AS is_blocking
      FROM executing_requests_report e)
