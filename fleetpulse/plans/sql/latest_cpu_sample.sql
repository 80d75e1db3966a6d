-- uses: cpu_samples
SELECT DISTINCT ON (server, captured_at) server, captured_at, record_id, total_pct, server_pct
FROM cpu_samples
ORDER BY record_id DESC NULLS LAST, total_pct DESC NULLS LAST, server_pct DESC NULLS LAST
