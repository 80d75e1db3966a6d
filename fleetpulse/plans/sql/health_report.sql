-- uses: check_parallelism, check_numa_affinity, check_cpu_load, check_memory_limits, check_memory_pressure
-- uses: recommend_max_memory, check_platform
SELECT server, captured_at, check_name,
       CASE WHEN verdict LIKE 'warn%' THEN 'warning'
            WHEN verdict LIKE 'info%' OR verdict = 'unknown' THEN 'info'
            ELSE 'ok' END AS severity,
       verdict
FROM (
    SELECT server, captured_at, 'parallelism' AS check_name, verdict FROM check_parallelism
    UNION ALL SELECT server, captured_at, 'numa_affinity', verdict FROM check_numa_affinity
    UNION ALL SELECT server, captured_at, 'cpu_load', verdict FROM check_cpu_load
    UNION ALL SELECT server, captured_at, 'max_memory', max_verdict FROM check_memory_limits
    UNION ALL SELECT server, captured_at, 'min_memory', min_verdict FROM check_memory_limits
    UNION ALL SELECT server, captured_at, 'free_memory', free_verdict FROM check_memory_pressure
    UNION ALL SELECT server, captured_at, 'committed_memory', committed_verdict FROM check_memory_pressure
    UNION ALL SELECT server, captured_at, 'memory_sizing', verdict FROM recommend_max_memory
    UNION ALL SELECT server, captured_at, 'locked_pages', locked_pages_verdict FROM check_platform
    UNION ALL SELECT server, captured_at, 'firmware', firmware_verdict FROM check_platform
    UNION ALL SELECT server, captured_at, 'remote_admin',
                     CASE WHEN in_use['remote admin connections'] = 0 THEN 'info_off' ELSE 'ok' END FROM capture_settings
)
