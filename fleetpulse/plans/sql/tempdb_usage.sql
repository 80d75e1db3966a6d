-- uses: distinct_requests, distinct_sessions, distinct_tasks
SELECT server, captured_at, session_id, request_id, is_idle,
       sum(coalesce(user_alloc, 0) + coalesce(internal_alloc, 0))::BIGINT AS tempdb_allocations,
       greatest(tempdb_allocations - sum(coalesce(user_dealloc, 0) + coalesce(internal_dealloc, 0))::BIGINT, 0)
           AS tempdb_current
FROM (
    SELECT server, captured_at, session_id, request_id, false AS is_idle, COLUMNS('alloc$')
    FROM distinct_requests LEFT JOIN distinct_tasks USING (server, captured_at, session_id, request_id)
    UNION ALL BY NAME
    SELECT server, captured_at, session_id, 0 AS request_id, true AS is_idle, COLUMNS('alloc$')
    FROM distinct_sessions ANTI JOIN requests USING (server, captured_at, session_id)
)
GROUP BY server, captured_at, session_id, request_id, is_idle
