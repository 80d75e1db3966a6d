-- uses: wait_labels
SELECT server, label, count(*) AS waits, sum(wait_duration_ms)::BIGINT AS total_ms, max(wait_duration_ms) AS max_ms
FROM task_waits JOIN wait_labels USING (server, wait_type, description)
GROUP BY ALL
