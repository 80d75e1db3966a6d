-- uses: capture_settings
SELECT server, captured_at, major, minor, build,
       epoch_ms(captured_at) // 60000 - epoch_ms(start_time) // 60000 AS uptime_minutes,
       property['Edition'] AS edition, property['HostPlatform'] AS host_platform, property['OsVersion'] AS os_version,
       property['IsClustered'] = '1' AS is_clustered, property['BufferPoolExtensionState'] = '5' AS has_pool_extension,
       cpu_count, ram_mb, committed_kb // 1024 AS committed_mb, in_use['max degree of parallelism'] AS maxdop,
       in_use['max server memory (MB)'] AS max_memory_mb,
       coalesce(len([c FOR c IN config IF c.value <> c.value_in_use]), 0) AS pending_settings
FROM capture_settings
