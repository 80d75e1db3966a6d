-- uses: cpu_samples
SELECT *, coalesce(greatest(100 - server_pct - idle_pct, 0), 0) AS other_pct,
       CASE WHEN idle_pct < 10 THEN 'warn_over_90' WHEN idle_pct < 30 THEN 'warn_over_70' ELSE 'ok' END AS verdict
FROM (
    SELECT server, to_timestamp(epoch_ms(event_time) // 600000 * 600) AS window_start, count(*) AS samples,
           trunc(avg(server_pct))::BIGINT AS server_pct, trunc(avg(idle_pct))::BIGINT AS idle_pct
    FROM (SELECT DISTINCT server, event_time, record_id, server_pct, idle_pct FROM cpu_samples)
    GROUP BY ALL
)
