-- uses: captured_files, database_names
SELECT server, captured_at, database_id, file_id, database_name, name AS file_name, type_desc, state_desc,
       size * 8 // 1024 AS size_mb,
       CASE WHEN max_size = -1 THEN 'Unlimited' ELSE max_size::VARCHAR END AS max_size,
       CASE WHEN is_percent_growth THEN growth ELSE growth * 8 // 1024 END AS growth,
       CASE WHEN is_percent_growth THEN 'Pct' ELSE 'MB' END AS growth_type
FROM captured_files LEFT JOIN database_names USING (server, database_id)
