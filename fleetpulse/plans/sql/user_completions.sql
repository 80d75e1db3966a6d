-- uses: completion_events
SELECT * FROM completion_events
WHERE database_id > 4 AND duration > 0
  AND event_id NOT IN (SELECT event_id FROM event_fields WHERE fields['is_system'] <> 'false')
