-- uses: distinct_captures
WITH readings AS (
    SELECT *, row_number() OVER (PARTITION BY server, name ORDER BY captured_at)
            - row_number() OVER (PARTITION BY server, name, value, value_in_use ORDER BY captured_at) AS stretch
    FROM (SELECT server, captured_at, unnest(config, recursive := true) FROM distinct_captures)
)
SELECT server, name AS setting_name, min(captured_at) AS valid_from,
       lead(min(captured_at)) OVER (PARTITION BY server, name ORDER BY min(captured_at)) AS valid_to,
       value AS configured_value, value_in_use, count(*) AS captures
FROM readings
GROUP BY server, name, value, value_in_use, stretch
