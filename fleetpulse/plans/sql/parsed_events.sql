-- Each event once, with its outcome. Without an XML parser, a document counts as well-formed unless it is cut off.
SELECT *, CASE WHEN coalesce(trim(xml, E' \t\r\n'), '') = '' THEN 'empty'
               WHEN NOT is_whole THEN 'malformed'
               WHEN event_time IS NULL THEN 'no_time'
               ELSE 'accepted' END AS outcome
FROM (
    SELECT event_id, server, event_name, landed_at, replace(event_data, chr(3), '?') AS xml,
           regexp_matches(xml, '(?s)^<event\b.*</event>$') AS is_whole,
           CASE WHEN is_whole
                THEN TRY_CAST(regexp_extract(xml, '^<event [^>]*timestamp="([\d-]+T[^"]+)"', 1) AS TIMESTAMPTZ)
           END AS event_time
    FROM (SELECT DISTINCT * FROM event_log)
)
