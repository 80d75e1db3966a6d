-- uses: session_activity_report
SELECT server, make_timestamp(epoch_us(captured_at))::DATE AS capture_date, count(DISTINCT captured_at) AS captures,
       count(*) AS report_rows, count(blocking_session_id) AS blocked_rows,
       count(*) FILTER (status = 'sleeping') AS sleeping_rows, count(statement) AS rows_with_statement,
       max(elapsed_ms) AS max_elapsed_ms
FROM session_activity_report
GROUP BY ALL
