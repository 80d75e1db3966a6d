-- uses: distinct_captures
WITH clerks AS (
    SELECT *, CASE WHEN type SIMILAR TO 'CACHESTORE_(COLUMNSTOREOBJECTPOOL|CLRPROC|OBJCP|PHDR|SQLCP|TEMPTABLES)'
                     OR type SIMILAR TO 'MEMORYCLERK_(SQLBUFFERPOOL|SQLCLR|SQLGENERAL|SQLLOGPOOL|SQLOPTIMIZER)'
                     OR type SIMILAR TO 'MEMORYCLERK_(SQLQUERYCOMPILE|SQLQUERYEXEC|SQLQUERYPLAN|SQLSTORENG|XTP)'
                     OR type SIMILAR TO 'OBJECTSTORE_(LOCK_MANAGER|SNI_PACKET)|USERSTORE_(DBMETADATA|OBJPERM)'
                   THEN type ELSE 'Others' END AS clerk_type
    FROM (SELECT server, captured_at, unnest(clerks, recursive := true) FROM distinct_captures)
    WHERE type IS NOT NULL
)
SELECT server, captured_at, clerk_type,
       sum(list_sum([0, pages_kb, virtual_memory_committed_kb, shared_memory_committed_kb,
                     CASE WHEN clerk_type <> 'Others' THEN awe_allocated_kb END]))::BIGINT AS allocated_kb
FROM clerks
GROUP BY ALL
