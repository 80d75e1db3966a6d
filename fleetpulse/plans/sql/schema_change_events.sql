WITH notices AS (
    SELECT *, regexp_matches(message_body, '(?s)^<EVENT_INSTANCE>.*</EVENT_INSTANCE>$') AS is_whole,
           map_from_entries([
               (regexp_extract(element, '\w+'),
                split_part(element, '>', 2).replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
                                           .replace('&amp;', '&'))
               FOR element IN regexp_extract_all(message_body, '<\w+>\s*[^<\s][^<]*') IF is_whole
           ]) AS elements
    FROM (SELECT DISTINCT * FROM ddl_messages)
)
SELECT message_id, server, landed_at, message_body,
       TRY_CAST(elements['PostTime'] || 'Z' AS TIMESTAMPTZ) AS post_time,
       elements['EventType'] AS event_type, elements['LoginName'] AS login_name,
       elements['DatabaseName'] AS database_name, elements['SchemaName'] AS schema_name,
       elements['ObjectName'] AS object_name, elements['ObjectType'] AS object_type,
       TRY_CAST(elements['SPID'] AS BIGINT) AS spid,
       CASE WHEN message_body IS NULL THEN 'skipped'
            WHEN NOT is_whole THEN 'malformed'
            WHEN event_type NOT SIMILAR TO '(CREATE|ALTER|DROP)_(FUNCTION|INDEX|PROCEDURE|TABLE|TRIGGER|VIEW)'
                THEN 'skipped'
            WHEN event_type || login_name || database_name || schema_name || object_name || object_type IS NULL
                THEN 'incomplete'
            ELSE 'accepted' END AS outcome
FROM notices
