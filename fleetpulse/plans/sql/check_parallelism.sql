-- uses: processor_topology
WITH limits AS (
    SELECT *, configured['max degree of parallelism'] AS setting, (cpus + nodes - 1) // nullif(nodes, 0) AS per_node,
           CASE WHEN nodes = 1 THEN least(online_cpus, 8)
                WHEN major < 13 THEN least(per_node, 8)
                WHEN per_node <= 15 THEN per_node
                ELSE (per_node + 1) // 2 END AS most
    FROM processor_topology JOIN capture_settings USING (server, captured_at)
)
SELECT server, captured_at, setting, CASE WHEN nodes > 0 THEN least(most, 16) END AS recommended,
       CASE WHEN setting IS NULL OR nodes = 0 THEN 'unknown'
            WHEN setting > online_cpus THEN 'warn_exceeds_cpus'
            WHEN nodes = 1 AND online_cpus <= 8 AND setting IN (0, online_cpus) THEN 'ok'
            WHEN (nodes = 1 AND online_cpus <= 8) OR setting = 0 OR setting > most THEN 'warn_not_recommended'
            ELSE 'ok' END AS verdict
FROM limits
