-- uses: distinct_details
WITH entries AS (
    SELECT server, captured_at, unnest(database_options, max_depth := 2) FROM distinct_details
), marked AS (
    SELECT *, log_reuse_wait IS DISTINCT FROM lag(log_reuse_wait) OVER history AS is_change
    FROM entries WINDOW history AS (PARTITION BY server, database_id ORDER BY captured_at)
)
SELECT server, captured_at, database_id, name AS database_name, recovery_model, owner_name, create_date, log_reuse_wait,
       CASE WHEN log_reuse_wait != 'NOTHING'
            THEN max(IF(is_change, captured_at, NULL)) OVER (PARTITION BY server, database_id ORDER BY captured_at)
       END AS log_wait_since,
       marked.* EXCLUDE (server, captured_at, database_id, owner_name, create_date, log_reuse_wait, is_change)
FROM marked LEFT JOIN db_catalog USING (server, database_id)
