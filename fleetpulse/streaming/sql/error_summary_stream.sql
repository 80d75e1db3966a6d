-- uses: error_detail
SELECT to_timestamp(epoch_ms(event_time) // 3600000 * 3600) AS window_start,
       server, database_name, object_name, error_number, message, app_name, count(*) AS errors,
       min(event_time) AS first_time, max(event_time) AS last_time,
       min(statement) AS min_statement, max(statement) AS max_statement,
       min(host_name) AS min_host_name, max(host_name) AS max_host_name
FROM error_detail
GROUP BY ALL
