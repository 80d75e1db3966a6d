-- uses: distinct_captures
WITH sightings AS (
    SELECT server, captured_at, capture_seq, b.spid AS session_id, max(b.login_time) AS login_time,
           count(DISTINCT w.spid) AS waiters, max(w.waittime) AS wait_ms
    FROM processes b JOIN processes w USING (server, captured_at) JOIN distinct_captures USING (server, captured_at)
    WHERE w.blocked = b.spid AND w.blocked <> 0 AND w.spid <> b.spid
    GROUP BY ALL
), steps AS (
    SELECT *, capture_seq - lag(capture_seq) OVER (PARTITION BY server, session_id, login_time ORDER BY captured_at) AS step
    FROM sightings
), episodes AS (
    SELECT *, max(captured_at) FILTER (step IS DISTINCT FROM 1)
                  OVER (PARTITION BY server, session_id, login_time ORDER BY captured_at) AS first_seen
    FROM steps
)
SELECT server, session_id, first_seen, login_time, max(captured_at) AS last_seen, count(*) AS captures,
       max(waiters) AS peak_waiters, max(wait_ms) AS max_wait_ms
FROM episodes
GROUP BY ALL
