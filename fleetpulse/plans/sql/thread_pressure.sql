-- uses: distinct_captures
SELECT server, captured_at, max_workers_count AS total_threads, sum(active_workers_count)::BIGINT AS used_threads,
       max_workers_count - used_threads AS available_threads, sum(runnable_tasks_count)::BIGINT AS runnable_tasks,
       sum(work_queue_count)::BIGINT AS queued_work, sum(current_workers_count)::BIGINT AS current_workers
FROM distinct_captures
LEFT JOIN (FROM (SELECT server, captured_at, unnest(schedulers, recursive := true) FROM distinct_captures)
           WHERE status = 'VISIBLE ONLINE') USING (server, captured_at)
GROUP BY server, captured_at, max_workers_count
