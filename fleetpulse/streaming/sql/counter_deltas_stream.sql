-- uses: distinct_requests, capture_links
SELECT server, n.captured_at, session_id, request_id, epoch_ms(n.captured_at) - epoch_ms(o.captured_at) AS interval_ms,
       CASE WHEN n.cpu_time >= o.cpu_time THEN n.cpu_time - o.cpu_time END AS cpu_delta,
       CASE WHEN n.reads >= o.reads THEN n.reads - o.reads END AS reads_delta,
       CASE WHEN n.logical_reads >= o.logical_reads THEN n.logical_reads - o.logical_reads END AS logical_reads_delta,
       CASE WHEN n.writes >= o.writes THEN n.writes - o.writes END AS writes_delta,
       CASE WHEN n.granted_query_memory >= o.granted_query_memory
            THEN n.granted_query_memory - o.granted_query_memory END AS memory_delta
FROM (FROM distinct_requests JOIN capture_links USING (server, captured_at)) n
JOIN distinct_requests o USING (server, session_id, request_id, start_time)
WHERE o.captured_at = n.previous_at
