-- uses: distinct_captures, distinct_requests, database_names
WITH candidates AS (
    SELECT server, captured_at, transaction_id, session_id, request_id FROM distinct_requests
    UNION
    SELECT server, captured_at, t.transaction_id, session_id, coalesce(request_id, 0)
    FROM (SELECT server, captured_at, unnest(session_transactions, recursive := true) FROM distinct_captures) t
    LEFT JOIN distinct_requests USING (server, captured_at, session_id)
), per_database AS (
    SELECT server, captured_at, session_id, request_id, database_id,
           sum(coalesce(log_record_count, 0)) AS records, sum(coalesce(log_bytes_used, 0)) // 1024 AS kb,
           min(begin_time) AS began
    FROM (SELECT server, captured_at, unnest(database_transactions, recursive := true) FROM distinct_captures)
    JOIN (SELECT server, captured_at, unnest(active_transactions, recursive := true) FROM distinct_captures)
        USING (server, captured_at, transaction_id)
    JOIN (SELECT DISTINCT ON (server, captured_at, transaction_id) * FROM candidates ORDER BY request_id, session_id)
        USING (server, captured_at, transaction_id)
    WHERE database_id < 32767 AND transaction_begin_time <= captured_at
    GROUP BY ALL
)
SELECT server, captured_at, session_id, request_id, max(began) AS tran_start_time,
       string_agg(format('{}: {} ({} kB)', coalesce(database_name, '(null)'), records, kb), ','
                  ORDER BY began DESC NULLS LAST, database_id) AS tran_log_writes,
       sum(records)::BIGINT AS log_records, sum(kb)::BIGINT AS log_kb
FROM per_database LEFT JOIN database_names USING (server, database_id)
GROUP BY ALL
