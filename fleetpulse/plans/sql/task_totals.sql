-- uses: distinct_tasks
SELECT server, captured_at, session_id, request_id, count(*) AS tasks, sum(pending_io_count)::BIGINT AS physical_io,
       sum(context_switches_count)::BIGINT AS context_switches,
       sum(usermode_time + kernel_time)::BIGINT AS thread_cpu_ms
FROM distinct_tasks
WHERE session_id IS NOT NULL AND request_id IS NOT NULL
GROUP BY ALL
