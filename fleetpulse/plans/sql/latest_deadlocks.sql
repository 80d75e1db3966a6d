-- uses: deadlock_elements
SELECT server, row_number() OVER (PARTITION BY server ORDER BY event_time DESC, event_id DESC) AS deadlock_no,
       event_id, event_time,
       count(*) FILTER (tag = 'process') AS processes, count(*) FILTER (tag = 'victimProcess') AS victims
FROM deadlock_elements
GROUP BY server, event_id, event_time
QUALIFY deadlock_no <= 50
