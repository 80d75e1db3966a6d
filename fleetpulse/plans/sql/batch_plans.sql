-- uses: cached_plans
-- The cached plans of whole batches.
SELECT server, sql_handle, plan_handle, query_plan
FROM cached_plans WHERE statement_start_offset = 0 AND statement_end_offset = -1
