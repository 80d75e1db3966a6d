-- uses: capture_settings
SELECT server, captured_at, ram_mb, free_mb,
       CASE WHEN ram_mb > 0 AND free_mb * 100 < 6 * ram_mb THEN 'warn_low_share'
            WHEN free_mb <= 192 THEN 'warn_low_amount'
            ELSE 'ok' END AS free_verdict,
       ['info_shrinking', 'ok', 'info_growing'][sign(committed_target_kb - committed_kb) + 2] AS committed_verdict,
       CASE WHEN property['LowMemoryThreshold'] SIMILAR TO '-?\d+' THEN property['LowMemoryThreshold']::BIGINT
            WHEN ram_mb <= 4096 THEN 32
            ELSE 64 END AS low_threshold_mb,
       3 * low_threshold_mb AS high_threshold_mb
FROM capture_settings
