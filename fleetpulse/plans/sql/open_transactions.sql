-- uses: distinct_captures, distinct_requests, database_names
SELECT server, captured_at, session_id, request_id, transaction_id, database_id, name AS transaction_name,
       database_name, begin_time, epoch_ms(captured_at) // 1000 - epoch_ms(begin_time) // 1000 AS age_seconds,
       text AS sql_text
FROM (SELECT server, captured_at, unnest(session_transactions, recursive := true) FROM distinct_captures)
JOIN (SELECT server, captured_at, unnest(active_transactions, recursive := true) FROM distinct_captures)
    USING (server, captured_at, transaction_id)
JOIN (SELECT server, captured_at, unnest(database_transactions, recursive := true) FROM distinct_captures)
    USING (server, captured_at, transaction_id)
JOIN database_names USING (server, database_id)
JOIN (SELECT server, captured_at, session_id, request_id, sql_handle FROM distinct_requests)
    USING (server, captured_at, session_id)
LEFT JOIN (SELECT server, sql_handle, text FROM plan_cache) USING (server, sql_handle)
WHERE is_user_transaction AND transaction_state = 2
