-- uses: distinct_captures
-- Each capture that directly follows another, with that one's time.
SELECT server, captured_at, lag(captured_at) OVER history AS previous_at
FROM distinct_captures
WINDOW history AS (PARTITION BY server ORDER BY captured_at)
QUALIFY lag(capture_seq) OVER history = capture_seq - 1
