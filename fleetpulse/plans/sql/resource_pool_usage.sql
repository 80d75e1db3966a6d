-- uses: distinct_captures
SELECT server, captured_at, pool_id, group_id, p.name AS pool_name, max_cpu_percent, max_memory_kb, used_memory_kb,
       scheduler_mask, p.total_cpu_usage_ms AS pool_cpu_ms, g.name AS group_name, max_dop, total_request_count,
       queued_request_count, g.total_cpu_usage_ms AS group_cpu_ms
FROM (SELECT server, captured_at, unnest(pools, recursive := true) FROM distinct_captures) p
LEFT JOIN (SELECT server, captured_at, unnest(workload_groups, recursive := true) FROM distinct_captures) g
    USING (server, captured_at, pool_id)
