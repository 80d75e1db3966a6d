-- uses: capture_links, task_totals, tempdb_usage
WITH samples AS (
    FROM distinct_requests
    LEFT JOIN task_totals USING (server, captured_at, session_id, request_id)
    LEFT JOIN tempdb_usage USING (server, captured_at, session_id, request_id)
    LEFT JOIN capture_links USING (server, captured_at)
)
SELECT n.server, n.captured_at, n.session_id, n.request_id,
       epoch_ms(n.captured_at) - epoch_ms(o.captured_at) AS interval_ms,
       CASE WHEN n.thread_cpu_ms > o.thread_cpu_ms AND n.thread_cpu_ms - o.thread_cpu_ms > n.cpu_time - o.cpu_time
                THEN n.thread_cpu_ms - o.thread_cpu_ms
            WHEN n.cpu_time >= o.cpu_time THEN n.cpu_time - o.cpu_time END AS cpu_delta,
       CASE WHEN n.reads >= o.reads THEN n.reads - o.reads END AS reads_delta,
       CASE WHEN n.logical_reads >= o.logical_reads THEN n.logical_reads - o.logical_reads END AS logical_reads_delta,
       CASE WHEN n.writes >= o.writes THEN n.writes - o.writes END AS writes_delta,
       CASE WHEN n.granted_query_memory >= o.granted_query_memory
            THEN n.granted_query_memory - o.granted_query_memory END AS memory_delta,
       CASE WHEN n.physical_io >= o.physical_io THEN n.physical_io - o.physical_io END AS physical_io_delta,
       CASE WHEN n.context_switches >= o.context_switches
            THEN n.context_switches - o.context_switches END AS context_switches_delta,
       CASE WHEN n.tempdb_allocations >= o.tempdb_allocations
            THEN n.tempdb_allocations - o.tempdb_allocations END AS tempdb_allocations_delta,
       n.tempdb_current - o.tempdb_current AS tempdb_current_delta
FROM samples n
LEFT JOIN samples o ON o.server = n.server AND o.captured_at = n.previous_at AND o.session_id = n.session_id
    AND o.request_id = n.request_id AND o.start_time = n.start_time
