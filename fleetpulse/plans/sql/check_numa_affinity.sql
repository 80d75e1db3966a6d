-- uses: node_cpus
SELECT server, captured_at, count(parent_node_id) AS nodes, count(*) FILTER (online = 1) AS single_cpu_nodes,
       count(*) FILTER (online = 0) AS empty_nodes,
       CASE WHEN nodes <= 1 THEN 'not_applicable'
            WHEN single_cpu_nodes > 0 THEN 'warn_single_cpu_node'
            WHEN empty_nodes > 0 THEN 'warn_empty_node'
            ELSE 'ok' END AS verdict
FROM distinct_captures LEFT JOIN node_cpus USING (server, captured_at)
GROUP BY server, captured_at
