-- uses: deadlock_frames, latest_deadlocks, statement_cuts, database_names, batch_objects, program_labels
SELECT event_id, process_no, frame_no, server, deadlock_no, event_time, is_victim, spid, program_label, host_name,
       transaction_name, database_name, object_name, statement, page_lock_object, key_lock_object, key_lock_index
FROM (SELECT *, client_app AS program_name FROM deadlock_frames)
LEFT JOIN statement_cuts ON cut_server = server AND cut_handle = sql_handle AND offsets = [offset_start, offset_end]
JOIN latest_deadlocks USING (server, event_id, event_time)
LEFT JOIN plan_cache USING (server, sql_handle)
LEFT JOIN database_names USING (server, database_id)
LEFT JOIN batch_objects USING (server, sql_handle, database_id)
LEFT JOIN program_labels USING (server, program_name)
