-- uses: deadlock_elements
WITH RECURSIVE locked AS (
    SELECT DISTINCT server, event_id, attributes['objectname'] AS object_name
    FROM deadlock_elements WHERE tag IN ('pagelock', 'keylock') AND object_name IS NOT NULL
), links AS (
    SELECT DISTINCT server, a.object_name, b.object_name AS other FROM locked a JOIN locked b USING (server, event_id)
), connected AS (
    FROM links
    UNION
    SELECT c.server, c.object_name, l.other FROM connected c JOIN links l ON l.server = c.server AND l.object_name = c.other
)
SELECT server, object_name, min(other) AS group_name, count(*) AS group_size, deadlocks
FROM connected
JOIN (SELECT server, object_name, count(*) AS deadlocks FROM locked GROUP BY ALL) USING (server, object_name)
GROUP BY ALL
