-- The session that took each capture.
SELECT DISTINCT server, captured_at, collector_session_id AS session_id FROM captures
