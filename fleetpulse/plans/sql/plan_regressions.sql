-- uses: cached_stats
SELECT server, sql_handle, statement_start_offset, statement_end_offset,
       first(plan_handle ORDER BY cached_time DESC, plan_handle) AS current_plan,
       first(plan_handle ORDER BY mean, plan_handle) AS best_plan,
       first(mean ORDER BY cached_time DESC, plan_handle) AS current_mean_us,
       min(mean) AS best_mean_us,
       (current_mean_us - best_mean_us) * first(execution_count ORDER BY cached_time DESC, plan_handle) AS lost_us
FROM (SELECT *, total_elapsed_time // execution_count AS mean FROM cached_stats
      WHERE kind = 'query' AND execution_count > 0 AND cached_time IS NOT NULL AND total_elapsed_time IS NOT NULL)
GROUP BY server, sql_handle, statement_start_offset, statement_end_offset
HAVING current_mean_us > best_mean_us
