-- uses: distinct_captures
-- The CPUs on each memory node of each capture.
SELECT server, captured_at, parent_node_id, count(*) AS all_cpus, count(*) FILTER (is_online) AS online
FROM (SELECT server, captured_at, unnest(schedulers, recursive := true) FROM distinct_captures)
WHERE scheduler_id < 255 AND parent_node_id < 64 AND cpu_id IS NOT NULL
GROUP BY ALL
