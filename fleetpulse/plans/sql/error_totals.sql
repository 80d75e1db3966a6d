-- uses: parsed_events
SELECT server, count(*) AS captured_errors, count(*) FILTER (outcome = 'accepted') AS readable_errors,
       min(event_time) AS first_time, max(event_time) AS last_time
FROM parsed_events
WHERE event_name = 'error_reported'
GROUP BY server
