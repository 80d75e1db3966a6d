-- uses: schema_change_events
SELECT message_id, server, post_time, event_type, login_name, database_name, schema_name, object_name, object_type, spid,
       (SELECT host_name FROM sessions s WHERE s.server = c.server AND s.session_id = c.spid AND s.login_time <= c.post_time
        ORDER BY login_time DESC, captured_at DESC LIMIT 1) AS host_name
FROM schema_change_events c
WHERE outcome = 'accepted'
