-- uses: distinct_requests, distinct_sessions
SELECT server, captured_at, session_id, request_id, start_time,
       regexp_replace(replace(event_info, chr(0), ''), '[^\t\n\r -\x{10FFFF}]', '?', 'g') AS outer_command
FROM distinct_requests
LEFT JOIN (SELECT server, captured_at, session_id, input_buffer.* FROM distinct_sessions)
    USING (server, captured_at, session_id, start_time)
