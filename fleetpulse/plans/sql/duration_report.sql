-- uses: user_completions
SELECT server, object_name, count(*) AS executions, min(event_time) AS first_time, max(event_time) AS last_time,
       min(duration) AS min_duration_us, max(duration) AS max_duration_us,
       (sum(duration) // count(*))::BIGINT AS avg_duration_us
FROM user_completions
GROUP BY ALL
