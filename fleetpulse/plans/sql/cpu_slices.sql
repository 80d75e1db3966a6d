-- uses: cpu_samples
SELECT *, coalesce(greatest(100 - server_pct - idle_pct, 0), 0) AS other_pct
FROM (
    SELECT c.server, c.captured_at, slice_minutes, count(s.server) AS samples,
           trunc(avg(server_pct))::BIGINT AS server_pct, trunc(avg(idle_pct))::BIGINT AS idle_pct
    FROM (SELECT server, captured_at, unnest(range(10, 121, 10)) AS slice_minutes FROM distinct_captures) c
    LEFT JOIN cpu_samples s ON s.server = c.server AND s.captured_at = c.captured_at
        AND event_time > c.captured_at - to_minutes(slice_minutes)
        AND (slice_minutes = 10 OR event_time <= c.captured_at - to_minutes(slice_minutes - 10))
    GROUP BY ALL
)
