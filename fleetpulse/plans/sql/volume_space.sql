-- uses: captured_files
SELECT server, captured_at,
       row_number() OVER (PARTITION BY server, captured_at
                          ORDER BY free_mb NULLS FIRST, volume_mount_point, total_mb NULLS FIRST) AS sort_position,
       volume_mount_point, total_mb, free_mb
FROM (SELECT DISTINCT server, captured_at, volume_mount_point, volume_total_bytes // 1048576 AS total_mb,
                      volume_available_bytes // 1048576 AS free_mb
      FROM captured_files WHERE volume_mount_point IS NOT NULL)
