-- uses: task_waits, page_classes, database_names
-- The label of every wait type and description that occurs on a server.
WITH seen AS (
    SELECT *, CASE WHEN description SIMILAR TO '\d+:\d+:\d+' THEN string_split(description, ':') END AS parts,
           parts[1]::BIGINT AS database_id, parts[3]::BIGINT AS page
    FROM (SELECT server, wait_type, description FROM task_waits
          UNION SELECT server, rtrim(lastwaittype), rtrim(waitresource) FROM processes)
)
SELECT server, wait_type, description,
       wait_type || CASE
           WHEN wait_type SIMILAR TO 'PAGE(IO)?LATCH_.*' AND parts IS NOT NULL
               THEN format(':{}:{}({})', coalesce(database_name, '(null)'), parts[2], page_class)
           WHEN wait_type = 'CXPACKET' AND regexp_matches(description, 'nodeId=\d')
               THEN ':' || regexp_extract(description, 'nodeId=(\d+)', 1)
           WHEN starts_with(wait_type, 'LATCH_') AND trim(description) <> ''
               THEN ' [' || split_part(trim(description), ' ', 1) || ']'
           WHEN wait_type = 'OLEDB' AND description SIMILAR TO '.+ \(SPID=\d+\)'
               THEN '[' || replace(description[:-2], ' (SPID=', ':') || ']'
           ELSE '' END AS label
FROM seen
LEFT JOIN database_names USING (server, database_id)
LEFT JOIN page_classes USING (page)
