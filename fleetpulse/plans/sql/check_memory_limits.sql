-- uses: processor_topology
SELECT server, captured_at, ram_mb, configured['max server memory (MB)'] AS max_mb,
       configured['min server memory (MB)'] AS min_mb,
       CASE WHEN max_mb = 2147483647 THEN 'warn_default'
            WHEN max_mb > ram_mb THEN 'warn_above_ram'
            WHEN max_mb > CASE WHEN edition_id IN (284895786, 1293598313) THEN 65536
                               WHEN edition_id = -1534726760 THEN 131072
                               WHEN engine_edition = 4 THEN 1410 END THEN 'warn_above_edition'
            ELSE 'ok' END AS max_verdict,
       CASE WHEN min_mb = 0 AND property['VirtualMachineType'] = 'HYPERVISOR' THEN 'warn_unset_on_vm'
            WHEN min_mb = 0 AND property['IsClustered'] = '1' THEN 'info_unset_on_cluster'
            WHEN min_mb = max_mb THEN 'warn_equals_max'
            WHEN nodes > 1 AND min_mb // nullif(nodes, 0) > ram_mb // nullif(nodes, 0) THEN 'warn_foreign_memory'
            ELSE 'ok' END AS min_verdict
FROM processor_topology JOIN capture_settings USING (server, captured_at)
