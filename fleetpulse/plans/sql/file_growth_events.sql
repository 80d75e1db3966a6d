-- uses: captured_files, database_names
WITH changes AS (
    SELECT server, captured_at, database_id, file_name AS traced_name, pages, duration_us, start_time, end_time,
           pages * 8 * count(*) AS growth_kb
    FROM (SELECT server, captured_at, unnest(trace, recursive := true) FROM distinct_captures)
    WHERE event_class BETWEEN 92 AND 95 AND epoch_ms(captured_at) // 3600000 - epoch_ms(start_time) // 3600000 < 72
    GROUP BY server, captured_at, database_id, file_name, pages, duration_us, start_time, end_time
)
SELECT DISTINCT server, captured_at, database_id, database_name, name AS file_name, type_desc,
       size * 8 // 1024 AS size_mb, growth_kb, CASE WHEN is_percent_growth THEN 'Pct' ELSE 'MB' END AS growth_type,
       duration_us // 1000 AS duration_ms, start_time, end_time
FROM changes
JOIN captured_files USING (server, captured_at, database_id)
LEFT JOIN database_names USING (server, database_id)
WHERE growth_kb > 0 AND lower(traced_name) = lower(name)
