-- uses: distinct_captures
-- Every database file of every capture.
SELECT server, captured_at, unnest(files, recursive := true) FROM distinct_captures
