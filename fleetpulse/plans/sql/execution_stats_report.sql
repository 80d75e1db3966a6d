-- uses: cached_stats, batch_plans, database_names, batch_objects
SELECT server, sql_handle, kind, plan_handle, statement_start_offset, statement_end_offset,
       CASE WHEN database_id = 32767 THEN 'ResourceDB' ELSE database_name END AS database_name,
       CASE WHEN kind <> 'query' AND database_id <> 32767 THEN object_name END AS object_name,
       cached_time, last_execution_time, execution_count,
       total_elapsed_time // nullif(execution_count, 0) AS avg_elapsed_time,
       total_worker_time // nullif(execution_count, 0) AS avg_worker_time,
       total_logical_reads // nullif(execution_count, 0) AS avg_logical_reads,
       total_physical_reads // nullif(execution_count, 0) AS avg_physical_reads,
       total_logical_writes // nullif(execution_count, 0) AS avg_logical_writes,
       last_elapsed_time, min_worker_time, max_worker_time, text AS sql_text, query_plan
FROM cached_stats
LEFT JOIN batch_plans USING (server, sql_handle, plan_handle)
LEFT JOIN database_names USING (server, database_id)
LEFT JOIN batch_objects USING (server, sql_handle, database_id)
