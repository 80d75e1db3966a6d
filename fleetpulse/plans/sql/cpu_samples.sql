-- uses: ring_elements
SELECT server, captured_at, TRY_CAST(regexp_extract(record, '^<Record id="([^"]*)"', 1) AS BIGINT) AS record_id,
       event_time,
       TRY_CAST(leaves['ProcessUtilization'] AS BIGINT) AS server_pct,
       TRY_CAST(leaves['SystemIdle'] AS BIGINT) AS idle_pct,
       100 - idle_pct AS total_pct
FROM ring_elements
WHERE ring_buffer_type = 'RING_BUFFER_SCHEDULER_MONITOR' AND record LIKE '%<SchedulerMonitorEvent><SystemHealth%'
