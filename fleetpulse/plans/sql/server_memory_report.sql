-- uses: distinct_details, processor_topology
WITH per_capture AS (
    SELECT server, captured_at, count(*) AS counted, min(n.vas_committed_kb) // 1024 AS min_node_mb,
           max(n.vas_committed_kb) // 1024 AS max_node_mb, sum(n.foreign_committed_kb)::BIGINT // 1024 AS foreign_mb
    FROM (SELECT server, captured_at, unnest(memory_nodes) AS n FROM distinct_details)
    JOIN processor_topology USING (server, captured_at) JOIN capture_settings USING (server, captured_at)
    WHERE n.memory_node_id < 64 AND nodes > 1 AND major >= 10
    GROUP BY ALL
)
SELECT server, captured_at, configured['max server memory (MB)'] AS max_mb,
       configured['min server memory (MB)'] AS min_mb, ram_mb, free_mb, committed_target_kb // 1024 AS commit_target_mb,
       committed_kb // 1024 AS committed_mb, locked_page_allocations_kb // 1024 AS locked_pages_mb,
       p.physical_in_use_kb // 1024 AS physical_in_use_mb, p.large_pages_kb // 1024 AS large_pages_mb,
       p.vas_total_kb // 1024 AS vas_total_mb, p.vas_reserved_kb // 1024 AS vas_reserved_mb,
       p.vas_committed_kb // 1024 AS vas_committed_mb, p.vas_available_kb // 1024 AS vas_available_mb,
       p.page_fault_count, p.memory_utilization_pct, p.is_physical_memory_low, p.is_virtual_memory_low,
       coalesce(counted, 0) AS node_count, min_node_mb, max_node_mb, foreign_mb
FROM capture_settings
LEFT JOIN (SELECT server, captured_at, process_memory AS p FROM distinct_details) USING (server, captured_at)
LEFT JOIN per_capture USING (server, captured_at)
WHERE is_full
