-- uses: distinct_sessions, distinct_captures
SELECT server, captured_at, session_id, login_time, host_name, program_name, login_name, status,
       last_request_start_time, last_request_end_time
FROM distinct_sessions JOIN distinct_captures USING (server, captured_at)
WHERE list_contains([e.endpoint_id FOR e IN endpoints IF e.name = 'Dedicated Admin Connection'], endpoint_id)
  AND session_id <> collector_session_id
