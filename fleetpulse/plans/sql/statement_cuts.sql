-- uses: error_events, deadlock_frames
-- The statement for every handle and pair of offsets that occurs. An empty unit is a surrogate pair's second half.
WITH wanted AS (
    SELECT server, sql_handle, [statement_start_offset, statement_end_offset] AS offsets FROM requests
    UNION SELECT server, max(rtrim(sql_handle)), [max(stmt_start), max(stmt_end)] FROM processes
          GROUP BY server, captured_at, spid, CASE WHEN rtrim(status) = 'sleeping' THEN 0 ELSE request_id END
    UNION SELECT server, most_recent_sql_handle, [0, -1] FROM sessions
    UNION SELECT server, sql_handle, [offset_start, offset_end] FROM error_events
    UNION SELECT server, sql_handle, [offset_start, offset_end] FROM deadlock_frames
), texts AS (
    SELECT server, sql_handle, text,
           flatten([CASE WHEN unicode(c) > 65535 THEN [c, ''] ELSE [c] END
                    FOR c IN string_split(text, '') IF c <> '']) AS units
    FROM plan_cache WHERE text IS NOT NULL
), cuts AS (
    SELECT *,
           CASE WHEN offsets[1] >= 0 THEN offsets[1] // 2 ELSE 0 END AS s,
           CASE WHEN offsets[2] > 0 THEN offsets[2] // 2 ELSE len(units) - 1 END AS e,
           coalesce(e >= len(units) OR s > e OR units[s + 1] = '' OR units[e + 2] = ''
                    OR (s > 0 AND regexp_full_match(units[s] || units[s + 1], '[A-Za-z0-9]{2}')), false) AS is_fallback
    FROM wanted JOIN texts USING (server, sql_handle)
)
SELECT server AS cut_server, sql_handle AS cut_handle, offsets, is_fallback,
       regexp_replace(replace(CASE WHEN is_fallback THEN text ELSE array_to_string(units[s + 1:e + 1], '') END,
                              chr(0), ''), '[^\t\n\r -\x{10FFFF}]', '?', 'g') AS statement
FROM cuts
