-- uses: error_detail
WITH landings AS (SELECT event_id, make_timestamp(epoch_us(landed_at))::DATE AS log_date FROM parsed_events)
SELECT log_date, server, database_name, object_name, error_number, message, app_name, count(*) AS errors,
       min(event_time) AS first_time, max(event_time) AS last_time,
       min(statement) AS min_statement, max(statement) AS max_statement,
       min(sql_text) AS min_sql_text, max(sql_text) AS max_sql_text,
       min(host_name) AS min_host_name, max(host_name) AS max_host_name,
       min(user_name) AS min_user_name, max(user_name) AS max_user_name
FROM error_detail JOIN landings USING (event_id)
WHERE log_date >= (SELECT max(log_date) - 15 FROM landings)
GROUP BY ALL
