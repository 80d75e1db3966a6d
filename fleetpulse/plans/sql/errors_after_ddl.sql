-- uses: schema_change_events, error_detail
WITH per_number AS (
    SELECT message_id, c.server, post_time, event_type, c.database_name, c.object_name, error_number,
           count(*) FILTER (event_time < post_time) AS earlier, count(*) FILTER (event_time >= post_time) AS later
    FROM schema_change_events c
    LEFT JOIN error_detail e ON e.server = c.server AND e.database_name = c.database_name
        AND event_time >= post_time - INTERVAL 1 HOUR AND event_time < post_time + INTERVAL 1 HOUR
    WHERE outcome = 'accepted' AND post_time IS NOT NULL
    GROUP BY ALL
)
SELECT message_id, server, post_time, event_type, database_name, object_name,
       sum(earlier)::BIGINT AS errors_before, sum(later)::BIGINT AS errors_after,
       count(error_number) FILTER (earlier = 0) AS new_error_numbers
FROM per_number
GROUP BY ALL
