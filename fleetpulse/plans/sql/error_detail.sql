-- uses: error_events, database_names, batch_objects, statement_cuts
SELECT event_id, server, event_time, error_number, message, database_name, schema_name, object_name, statement,
       sql_text, app_name, host_name, user_name
FROM error_events
LEFT JOIN statement_cuts ON cut_server = server AND cut_handle = sql_handle AND offsets = [offset_start, offset_end]
LEFT JOIN database_names USING (server, database_id)
LEFT JOIN batch_objects USING (server, sql_handle, database_id)
WHERE coalesce(error_number, 0) < 50000
