-- uses: distinct_tasks
-- Every wait of every task.
SELECT *, coalesce(resource_description, '') AS description
FROM (SELECT server, captured_at, task_address, session_id, request_id, unnest(waits, recursive := true)
      FROM distinct_tasks)
