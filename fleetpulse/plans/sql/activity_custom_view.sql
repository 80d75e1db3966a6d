-- uses: session_activity_report
SELECT server, captured_at,
       row_number() OVER (PARTITION BY server, captured_at
                          ORDER BY cpu_time DESC NULLS LAST, start_time, session_id, request_id NULLS FIRST
       ) AS sort_position,
       session_id, blocking_session_id, cpu_time, reads, logical_reads
FROM session_activity_report
