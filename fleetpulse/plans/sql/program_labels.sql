-- uses: deadlock_frames
-- The job, step and label of every program name that occurs on a server.
WITH programs AS (
    SELECT server, program_name,
           regexp_extract(program_name, '^SQLAgent - TSQL JobStep \(Job 0x([[:xdigit:]]{32}) : Step (\d+)\)$',
                          ['hex', 'step']) AS found,
           nullif(lower(found['hex']), '') AS h,
           h[7:8] || h[5:6] || h[3:4] || h[1:2] || '-' || h[11:12] || h[9:10] || '-' || h[15:16] || h[13:14]
               || '-' || h[17:20] || '-' || h[21:32] AS job_id,
           TRY_CAST(found['step'] AS BIGINT) AS step_id
    FROM (SELECT server, program_name FROM sessions UNION SELECT server, client_app FROM deadlock_frames)
)
SELECT server, program_name, job_id, p.step_id, min(job_name) AS job_name,
       min(step_name) FILTER (s.step_id = p.step_id) AS step_name,
       CASE WHEN job_id IS NOT NULL THEN 'SQL Job = ' || min(job_name)
            WHEN program_name LIKE 'SQL Server Prof%' THEN 'SQL Server Profiler'
            ELSE program_name END AS program_label
FROM programs p
LEFT JOIN (SELECT server, unnest(job_steps, recursive := true) FROM db_catalog) s USING (server, job_id)
GROUP BY server, program_name, job_id, p.step_id
