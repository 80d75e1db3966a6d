-- uses: capture_settings, eligible_databases
FROM (
    SELECT DISTINCT server, captured_at, database_id,
           unnest(list_concat([f.feature_name FOR f IN features IF f.database_id = database_id AND is_eligible], [
               CASE WHEN list_contains([r.database_id FOR r IN replicas], database_id)
                     AND property['IsHadrEnabled'] = '1' AND (major, build) < (13, 4000) THEN 'Always_On' END,
               CASE WHEN source_database_id IS NOT NULL AND database_id NOT IN (2, 3) THEN 'DB_Snapshot' END,
               CASE WHEN list_contains([f.database_id FOR f IN files IF f.type_desc = 'FILESTREAM'], database_id)
                     AND database_id NOT IN (2, 3) THEN 'Filestream' END
           ])) AS feature_name,
           database_name
    FROM eligible_databases JOIN capture_settings USING (server, captured_at) JOIN db_catalog USING (server, database_id)
)
WHERE feature_name IS NOT NULL
