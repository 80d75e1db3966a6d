-- uses: distinct_requests, batch_plans
SELECT server, captured_at, session_id, request_id,
       CASE WHEN is_live THEN 'live' WHEN s.query_plan IS NOT NULL THEN 'cached' END AS plan_source,
       CASE WHEN is_live THEN live_plan.query_plan ELSE s.query_plan END AS statement_plan,
       CASE WHEN is_live THEN live_plan.query_plan ELSE b.query_plan END AS batch_plan
FROM (SELECT *, live_plan.query_plan IS NOT NULL AND live_plan.plan_handle = plan_handle
                AND live_plan.statement_start_offset = statement_start_offset
                AND live_plan.statement_end_offset = statement_end_offset AS is_live
      FROM distinct_requests)
LEFT JOIN cached_plans s USING (server, sql_handle, plan_handle, statement_start_offset, statement_end_offset)
LEFT JOIN batch_plans b USING (server, sql_handle, plan_handle)
