-- uses: distinct_requests, statement_cuts
SELECT server, captured_at, session_id, request_id, statement, is_fallback
FROM distinct_requests
LEFT JOIN statement_cuts
    ON cut_server = server AND cut_handle = sql_handle AND offsets = [statement_start_offset, statement_end_offset]
