-- uses: event_fields
SELECT event_id, server, event_name, event_time,
       TRY_CAST(fields['cpu_time'] AS BIGINT) AS cpu_time,
       TRY_CAST(fields['duration'] AS BIGINT) AS duration,
       TRY_CAST(fields['logical_reads'] AS BIGINT) AS logical_reads,
       fields['object_name'] AS object_name,
       coalesce(fields['statement'], fields['batch_text']) AS statement,
       fields['server_principal_name'] AS principal_name,
       TRY_CAST(fields['database_id'] AS BIGINT) AS database_id,
       fields['database_name'] AS database_name,
       fields['client_hostname'] AS host_name,
       coalesce(fields['is_system'] = 'true', false) AS is_system,
       fields['query_hash'] AS query_hash
FROM event_fields
WHERE event_name IN ('rpc_completed', 'sp_statement_completed', 'sql_batch_completed', 'sql_statement_completed')
