-- uses: distinct_sessions, program_labels
SELECT server, captured_at, session_id, job_id, step_id, job_name, step_name, program_label
FROM distinct_sessions LEFT JOIN program_labels USING (server, program_name)
