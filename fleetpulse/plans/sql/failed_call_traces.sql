-- uses: error_events, completion_events
WITH steps AS (
    SELECT f.server, f.activity_guid, f.event_time, e.event_id IS NOT NULL AS is_error, e.error_number, e.message,
           c.statement,
           row_number() OVER (PARTITION BY f.server, f.activity_guid ORDER BY f.activity_sequence, f.event_id) AS place
    FROM event_fields f
    LEFT JOIN error_events e ON e.event_id = f.event_id
    LEFT JOIN completion_events c ON c.event_id = f.event_id
    WHERE coalesce(e.event_id, c.event_id) IS NOT NULL AND f.activity_sequence IS NOT NULL
)
SELECT server, activity_guid, count(*) AS events, count(*) FILTER (is_error) AS errors,
       max(error_number) FILTER (place = failed_at) AS first_error_number,
       max(message) FILTER (place = failed_at) AS first_error_message,
       failed_at - 1 AS completed_before,
       max(statement) FILTER (place = failed_at - 1) AS last_good_statement,
       min(event_time) AS start_time, max(event_time) AS end_time
FROM (SELECT *, min(place) FILTER (is_error) OVER (PARTITION BY server, activity_guid) AS failed_at FROM steps)
WHERE failed_at IS NOT NULL
GROUP BY server, activity_guid, failed_at
