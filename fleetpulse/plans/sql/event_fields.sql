-- uses: parsed_events
-- Each readable event with a map of its fields' values. A field's text child is filed under the name plus _text.
WITH elements AS (
    SELECT event_id, unnest(found) AS element, generate_subscripts(found, 1) AS place
    FROM (SELECT event_id, regexp_extract_all(xml, '(?s)<(data|action) name="\w+"(/>|>.*?</(data|action)>)') AS found
          FROM parsed_events WHERE outcome = 'accepted')
), firsts AS (
    SELECT event_id, regexp_extract(element, 'name="(\w+)"', 1) AS name, arg_min(element, place) AS element
    FROM elements GROUP BY 1, 2
), children AS (
    SELECT event_id, name, regexp_extract(element, '(?s)<value>(.*?)</value>', 1) AS raw FROM firsts
    UNION ALL
    SELECT event_id, name || '_text', regexp_extract(element, '(?s)<text>(.*?)</text>', 1) FROM firsts
), decoded AS (
    SELECT event_id, name, (raw).replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
                                .replace('&#x0D;', chr(13)).replace('&amp;', '&') AS content
    FROM children
)
SELECT event_id, server, event_name, landed_at, event_time, fields,
       lower(fields['attach_activity_id'][1:36]) AS activity_guid,
       TRY_CAST(fields['attach_activity_id'][38:] AS BIGINT) AS activity_sequence
FROM parsed_events
LEFT JOIN (SELECT event_id, map_from_entries(list((name, content))) AS fields
           FROM decoded WHERE regexp_matches(content, '\S') GROUP BY event_id) USING (event_id)
WHERE outcome = 'accepted'
