-- uses: ring_elements
SELECT server, captured_at, event_time, leaves['Action'] AS oom_action,
       TRY_CAST(leaves['Resources'] AS BIGINT) AS resources, leaves['Task'] AS task,
       TRY_CAST(leaves['Pool'] AS BIGINT) AS pool_id,
       [p.name FOR p IN pools IF p.pool_id = TRY_CAST(leaves['Pool'] AS BIGINT)][1] AS pool_name,
       TRY_CAST(leaves['MemoryUtilization'] AS BIGINT) AS utilization_pct, COLUMNS('_mb$')
FROM ring_elements
WHERE ring_buffer_type = 'RING_BUFFER_OOM'
