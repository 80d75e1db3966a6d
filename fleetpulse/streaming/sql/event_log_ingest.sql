-- uses: parsed_events
SELECT server, event_name, outcome, count(DISTINCT event_id) AS events, count(*) AS deliveries,
       count(DISTINCT file_name) AS files, min(event_time) AS first_time, max(event_time) AS last_time
FROM event_log JOIN parsed_events USING (event_id, server, event_name)
GROUP BY ALL
