-- uses: distinct_captures
WITH figures AS (
    SELECT server, captured_at, database_id, name, recovery_model, target_recovery_time,
           map_from_entries([(c.counter_name, c.cntr_value) FOR c IN counters IF c.instance_name = name]) AS counter,
           counter['Log File(s) Size (KB)'] AS size_kb, counter['Log File(s) Used Size (KB)'] AS used_kb,
           [f FOR f IN files IF f.database_id = database_id] AS own,
           [v.reserved_space_kb FOR v IN version_store IF v.database_id = database_id][1] AS version_kb
    FROM distinct_captures JOIN db_catalog USING (server)
)
SELECT server, captured_at, database_id, name AS database_name, recovery_model,
       list_sum([f.size FOR f IN own IF f.type_desc = 'ROWS'])::BIGINT * 8 // 1024 AS data_mb,
       coalesce(list_sum([f.size FOR f IN own IF f.type_desc = 'FILESTREAM'])::BIGINT * 8 // 1024, 0) AS filestream_mb,
       size_kb // 1024 AS log_mb, used_kb // 1024 AS log_used_mb,
       (200 * used_kb + sign(used_kb) * size_kb) // (2 * size_kb) AS log_used_pct,
       coalesce(version_kb // 1024, 0) AS version_store_mb,
       coalesce(target_recovery_time, 0) > 0 AS indirect_checkpoint
FROM figures
WHERE size_kb > 0
