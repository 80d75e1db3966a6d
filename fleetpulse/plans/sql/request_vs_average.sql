-- uses: distinct_requests, cached_stats
SELECT server, captured_at, session_id, request_id,
       greatest(epoch_ms(captured_at) - epoch_ms(start_time), 0) AS elapsed_ms, execution_count,
       s.total_elapsed_time // nullif(execution_count, 0) // 1000 AS avg_elapsed_ms,
       elapsed_ms - avg_elapsed_ms AS excess_ms
FROM distinct_requests
LEFT JOIN (FROM cached_stats WHERE kind = 'query') s
    USING (server, sql_handle, plan_handle, statement_start_offset, statement_end_offset)
