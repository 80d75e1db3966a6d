-- uses: session_activity_report, wait_labels
WITH texts AS (
    SELECT * REPLACE (format('{:,}', cpu_time) AS cpu_time, format('{:,}', reads) AS reads,
                      format('{:,}', logical_reads) AS logical_reads, format('{:,}', writes) AS writes,
                      format('{:,}', used_memory) AS used_memory),
           printf('%02d', elapsed_ms // 86400000) AS whole_days, wait_resource AS description
    FROM session_activity_report
)
SELECT server, captured_at, session_id, request_id,
       lpad(whole_days, max(len(whole_days)::INT) OVER capture, '0')
           || strftime(make_timestamp(elapsed_ms * 1000), ' %H:%M:%S.%g') AS elapsed,
       '(' || wait_ms || 'ms)' || label AS wait_info,
       lpad(cpu_time, max(len(cpu_time)::INT) OVER capture, ' ') AS cpu_time,
       lpad(reads, max(len(reads)::INT) OVER capture, ' ') AS reads,
       lpad(logical_reads, max(len(logical_reads)::INT) OVER capture, ' ') AS logical_reads,
       lpad(writes, max(len(writes)::INT) OVER capture, ' ') AS writes,
       lpad(used_memory, max(len(used_memory)::INT) OVER capture, ' ') AS used_memory
FROM texts LEFT JOIN wait_labels USING (server, wait_type, description)
WINDOW capture AS (PARTITION BY server, captured_at)
