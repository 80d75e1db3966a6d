-- uses: event_fields
SELECT event_id, server, event_time,
       TRY_CAST(fields['error_number'] AS BIGINT) AS error_number,
       TRY_CAST(fields['severity'] AS BIGINT) AS severity,
       fields['message'] AS message,
       TRY_CAST(fields['category'] AS BIGINT) AS category,
       fields['category_text'] AS category_text,
       fields['destination'] AS destination,
       fields['destination_text'] AS destination_text,
       TRY_CAST(fields['database_id'] AS BIGINT) AS database_id,
       fields['username'] AS user_name,
       fields['client_app_name'] AS app_name,
       fields['client_hostname'] AS host_name,
       fields['sql_text'] AS sql_text,
       activity_guid, activity_sequence,
       nullif(regexp_extract(lower(frame), ' handle="(?:0x)?([^"]*)"', 1), '') AS sql_handle,
       TRY_CAST(regexp_extract(frame, 'offsetStart="([^"]*)"', 1) AS BIGINT) AS offset_start,
       TRY_CAST(regexp_extract(frame, 'offsetEnd="([^"]*)"', 1) AS BIGINT) AS offset_end
FROM (SELECT *, regexp_extract(fields['tsql_stack'], '<frame\b[^>]*>') AS frame FROM event_fields)
WHERE event_name = 'error_reported'
