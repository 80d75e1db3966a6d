-- uses: schema_change_events
SELECT server, lower(database_name) AS database_name, lower(schema_name) AS schema_name,
       lower(object_name) AS object_name, object_type, count(*) AS changes,
       min(post_time) AS first_change, max(post_time) AS last_change,
       last(event_type ORDER BY post_time, message_id) AS last_event_type,
       last(login_name ORDER BY post_time, message_id) AS last_login,
       last(starts_with(event_type, 'DROP_') ORDER BY post_time, message_id) AS is_dropped
FROM schema_change_events
WHERE outcome = 'accepted' AND post_time IS NOT NULL
GROUP BY ALL
