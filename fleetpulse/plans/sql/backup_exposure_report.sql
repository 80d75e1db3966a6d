WITH latest AS (
    SELECT server, max(captured_at) AS as_of FROM captures WHERE is_full GROUP BY server
), known AS (
    SELECT server, b FROM (SELECT server, captured_at, unnest(backups) AS b FROM captures)
    QUALIFY row_number() OVER (PARTITION BY server, b.backup_set_id ORDER BY captured_at DESC) = 1
), usable AS (
    SELECT server, b.database_name AS name, b.type, b.backup_finish_date AS finished,
           lag(finished) OVER (PARTITION BY server, name ORDER BY finished) AS previous
    FROM known JOIN latest USING (server)
    WHERE NOT b.is_copy_only AND finished <= as_of
)
SELECT server, database_id, name AS database_name, recovery_model, as_of, count(finished) AS backups,
       max(finished) AS last_backup, max(finished) FILTER (WHERE type IN ('D', 'F', 'P')) AS last_full,
       max(finished) FILTER (WHERE type = 'L') AS last_log,
       min(epoch_ms(as_of) - epoch_ms(finished)) // 1000 AS exposure_seconds,
       max(epoch_ms(finished) - epoch_ms(previous)) // 1000 AS longest_gap_seconds
FROM db_catalog JOIN latest USING (server) LEFT JOIN usable USING (server, name)
WHERE database_id != 2 AND source_database_id IS NULL
GROUP BY ALL
