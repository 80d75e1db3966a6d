-- uses: top_wait_per_request, collectors
WITH RECURSIVE kept AS (
    SELECT server, captured_at, session_id, request_id, blocked, []::BIGINT[] AS path
    FROM top_wait_per_request ANTI JOIN collectors USING (server, captured_at, session_id)
    WHERE loginame ILIKE 'svc%' AND program_name NOT ILIKE '%loader%' AND is_user_process AND status <> 'sleeping'
    UNION
    SELECT server, captured_at, t.session_id, t.request_id, t.blocked, list_append(k.path, t.session_id)
    FROM kept k JOIN top_wait_per_request t USING (server, captured_at)
    WHERE t.session_id = k.blocked AND k.blocked <> 0 AND NOT list_contains(k.path, t.session_id)
)
SELECT server, captured_at, session_id, request_id, min(len(path)) AS hops, status, blocked, loginame, program_name
FROM kept JOIN top_wait_per_request USING (server, captured_at, session_id, request_id, blocked)
GROUP BY ALL
