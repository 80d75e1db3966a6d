-- uses: task_waits
-- The class of every number that occurs between the colons of a resource description.
SELECT DISTINCT TRY_CAST(part AS BIGINT) AS page,
       CASE WHEN page = 1 OR page % 8088 = 0 THEN 'PFS'
            ELSE coalesce(MAP {2: 'GAM', 3: 'SGAM'}[page], MAP {0: 'GAM', 1: 'SGAM', 6: 'DCM', 7: 'BCM'}[page % 511232], '*')
       END AS page_class
FROM (SELECT unnest(string_split(description, ':')) AS part
      FROM (SELECT description FROM task_waits
            UNION SELECT waitresource FROM processes
            UNION SELECT wait_resource FROM requests
            UNION SELECT resource_description FROM lock_requests))
