-- uses: distinct_captures
WITH taken AS (
    FROM (SELECT server, captured_at, unnest(backups, recursive := true) FROM distinct_captures) WHERE NOT is_copy_only
)
SELECT server, captured_at, backup_set_id, database_name,
       MAP {'D': 'Database', 'I': 'Diff_Database', 'L': 'Log', 'F': 'File', 'G': 'Diff_file', 'P': 'Partial',
            'Q': 'Diff_partial'}[type] AS backup_type,
       backup_start_date, backup_finish_date,
       ((backup_size * 100 + sign(backup_size) * 524288) // 1048576 * 0.01)::DECIMAL(20, 2) AS size_mb,
       ((compressed_backup_size * 100 + sign(compressed_backup_size) * 524288) // 1048576 * 0.01)::DECIMAL(20, 2)
           AS compressed_mb
FROM taken
JOIN (SELECT server, captured_at, database_name, max(backup_start_date) AS base
      FROM taken WHERE type IN ('D', 'F', 'P') GROUP BY ALL) USING (server, captured_at, database_name)
WHERE backup_start_date >= base
