-- uses: wait_labels, distinct_captures
WITH queued AS (
    SELECT server, captured_at, session_id, request_id, task_address, 'RUNNABLE' AS label,
           ms_ticks - wait_resumed_ms_ticks AS ms
    FROM distinct_tasks JOIN distinct_captures USING (server, captured_at)
    WHERE task_state = 'RUNNABLE' AND ms > 0
), waiting AS (
    SELECT server, captured_at, session_id, request_id, task_address, label, max(wait_duration_ms) AS ms
    FROM (FROM task_waits ANTI JOIN queued USING (server, captured_at, task_address))
    JOIN wait_labels USING (server, wait_type, description)
    WHERE wait_duration_ms > 0 AND wait_type <> 'OLEDB'
    GROUP BY ALL
), per_label AS (
    SELECT server, captured_at, session_id, request_id, label, count(*) AS n, max(ms) AS longest,
           CASE WHEN min(ms) = max(ms) THEN [min(ms)]
                WHEN count(*) = 2 THEN [min(ms), max(ms)]
                ELSE [min(ms), sum(ms) // count(*), max(ms)] END AS times
    FROM (FROM queued UNION ALL FROM waiting)
    WHERE session_id IS NOT NULL AND request_id IS NOT NULL
    GROUP BY ALL
)
SELECT server, captured_at, session_id, request_id,
       string_agg(format('({}x: {}ms){}', n, array_to_string(times, '/'), label), ', '
                  ORDER BY starts_with(label, 'LCK_') DESC, n DESC, label) AS wait_info,
       count(*) AS labels, max(longest) AS max_wait_ms
FROM per_label
GROUP BY ALL
