-- uses: deadlock_frames, batch_objects
SELECT server, object_name, is_victim, count(*) AS frames, count(DISTINCT event_id) AS deadlocks,
       max(event_time) AS last_time
FROM deadlock_frames
LEFT JOIN (FROM batch_objects WHERE is_own_database) USING (server, sql_handle)
GROUP BY ALL
