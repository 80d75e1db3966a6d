-- uses: distinct_captures, running_statements, database_names
SELECT server, captured_at, session_id, request_id,
       row_number() OVER (PARTITION BY server, captured_at
                          ORDER BY parallel_worker_count DESC NULLS LAST, cpu_time DESC, session_id, request_id
       ) AS sort_position,
       database_name, status, cpu_time, dop, parallel_worker_count,
       CASE WHEN transaction_isolation_level = 2
             AND list_contains([t.session_id FOR t IN session_transactions IF NOT t.is_snapshot], session_id)
                THEN 'Read Committed Snapshot Isolation'
            WHEN transaction_isolation_level BETWEEN 0 AND 5
                THEN ['Unspecified', 'Read Uncommitted', 'Read Committed', 'Repeatable Read', 'Serializable', 'Snapshot']
                     [transaction_isolation_level + 1]
            ELSE '???' END AS isolation_label,
       statement
FROM distinct_requests
JOIN running_statements USING (server, captured_at, session_id, request_id)
LEFT JOIN distinct_captures USING (server, captured_at)
LEFT JOIN database_names USING (server, database_id)
WHERE session_id >= 50 AND session_id IS DISTINCT FROM collector_session_id
