SELECT DISTINCT ON (server, captured_at) * FROM captures
