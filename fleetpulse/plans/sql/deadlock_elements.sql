-- uses: parsed_events
-- The elements of each readable deadlock graph in document order, with their non-blank attributes.
WITH tags AS (
    SELECT event_id, server, event_time, unnest(found) AS markup, generate_subscripts(found, 1) AS place
    FROM (SELECT *, regexp_extract_all(xml, '<\w[^>]*>') AS found
          FROM parsed_events WHERE outcome = 'accepted' AND event_name = 'xml_deadlock_report')
)
SELECT event_id, server, event_time, place, regexp_extract(markup, '[\w-]+') AS tag,
       count(*) FILTER (tag = 'process') OVER (PARTITION BY event_id ORDER BY place) AS process_no,
       map_from_entries([
           (split_part(pair, '=', 1),
            split_part(pair, '"', 2).replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
                                    .replace('&#x0D;', chr(13)).replace('&amp;', '&'))
           FOR pair IN regexp_extract_all(markup, '\w+="[^"]*"') IF trim(split_part(pair, '"', 2)) <> ''
       ]) AS attributes
FROM tags
