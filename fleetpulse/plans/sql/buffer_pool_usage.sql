-- uses: database_names
SELECT server, captured_at, database_id, numa_node, is_in_bpool_extension,
       CASE WHEN database_id = 32767 THEN 'ResourceDB' ELSE min(database_name) END AS database_name,
       count(DISTINCT (file_id, page_id)) AS pages, pages * 8 // 1024 AS size_mb,
       sum(row_count)::BIGINT // pages AS rows_per_page,
       sum(free_space_in_bytes)::BIGINT // pages AS free_bytes_per_page,
       trunc(avg(read_microsec))::BIGINT AS avg_read_microsec
FROM (SELECT DISTINCT * FROM buffer_pages WHERE file_id IS NOT NULL AND page_id IS NOT NULL)
LEFT JOIN database_names USING (server, database_id)
GROUP BY server, captured_at, database_id, numa_node, is_in_bpool_extension
