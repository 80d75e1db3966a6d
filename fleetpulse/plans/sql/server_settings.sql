-- uses: distinct_captures
SELECT server, captured_at, name AS setting_name, value AS configured_value, value_in_use,
       coalesce(value <> value_in_use, false) AS is_pending
FROM (SELECT server, captured_at, unnest(config, recursive := true) FROM distinct_captures)
