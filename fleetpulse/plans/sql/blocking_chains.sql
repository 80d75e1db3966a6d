WITH RECURSIVE edges AS (
    SELECT server, captured_at, spid AS session_id, max(blocked) AS blocker_session_id
    FROM processes WHERE blocked NOT IN (0, spid) GROUP BY ALL
), walks AS (
    SELECT server, captured_at, session_id, blocker_session_id AS spid, [session_id] AS path FROM edges
    UNION ALL
    SELECT server, captured_at, w.session_id, e.blocker_session_id, list_append(path, spid)
    FROM walks w JOIN edges e USING (server, captured_at) WHERE e.session_id = spid AND NOT list_contains(path, spid)
), finished AS (
    FROM walks ANTI JOIN (SELECT server, captured_at, session_id AS spid FROM edges) USING (server, captured_at, spid)
)
SELECT server, captured_at, session_id, blocker_session_id, spid AS head_session_id, len(path) AS depth,
       path IS NULL AS reaches_cycle, head_is_sleeping
FROM edges
LEFT JOIN finished USING (server, captured_at, session_id)
LEFT JOIN (SELECT server, captured_at, spid, bool_and(rtrim(status) = 'sleeping') AS head_is_sleeping
           FROM processes GROUP BY ALL) USING (server, captured_at, spid)
