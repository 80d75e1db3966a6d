-- uses: distinct_captures
SELECT server, captured_at, target_kb / 1024 AS target_mb, max_target_kb / 1024 AS max_target_mb,
       total_kb / 1024 AS total_mb, available_kb / 1024 AS available_mb, granted_kb / 1024 AS granted_mb,
       used_kb / 1024 AS used_mb, grantee_count, waiter_count, timeout_error_count, forced_grant_count
FROM distinct_captures
LEFT JOIN (FROM (SELECT server, captured_at, unnest(semaphores, recursive := true) FROM distinct_captures)
           WHERE pool_id = 2 AND semaphore_id = 0) USING (server, captured_at)
