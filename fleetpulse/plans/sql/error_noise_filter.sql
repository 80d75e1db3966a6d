-- uses: error_events
SELECT event_id, server, event_time, error_number, severity, message, app_name
FROM error_events
WHERE error_number <= 50000
  AND error_number NOT IN (951, 2528, 3014, 3211, 4035, 5701, 5703, 8153, 9104, 14205, 14549, 14635, 14638, 18265, 22803)
  AND error_number NOT BETWEEN 14213 AND 14216
  AND error_number NOT BETWEEN 14558 AND 14570
