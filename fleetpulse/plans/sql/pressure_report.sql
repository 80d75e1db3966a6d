-- uses: thread_pressure, semaphore_pressure, memory_grants, threadpool_waits, cpu_requests, admin_connection_users
-- uses: capture_settings
SELECT t.*, s.* EXCLUDE (server, captured_at),
       (SELECT count(*) FROM memory_grants x WHERE x.server = t.server AND x.captured_at = t.captured_at) AS open_grants,
       (SELECT count(*) FROM threadpool_waits x WHERE x.server = t.server AND x.captured_at = t.captured_at)
           AS threadpool_entries,
       (SELECT count(*) FROM cpu_requests x WHERE x.server = t.server AND x.captured_at = t.captured_at)
           AS user_requests,
       (SELECT count(*) FROM admin_connection_users x WHERE x.server = t.server AND x.captured_at = t.captured_at)
           AS admin_sessions,
       in_use['remote admin connections'] = 0 AS remote_admin_off
FROM thread_pressure t
JOIN semaphore_pressure s USING (server, captured_at)
JOIN capture_settings USING (server, captured_at)
