-- uses: distinct_captures
SELECT server, captured_at, database_id, name AS database_name,
       coalesce(list_min([coalesce(r.role, 1) FOR r IN own]), 1) AS replica_role,
       coalesce(state = 0 AND database_id >= 5
                AND NOT (replica_role = 2 AND len([r FOR r IN own IF r.secondary_role_allow_connections = 0]) > 0),
                false) AS is_eligible
FROM (SELECT *, [r FOR r IN replicas IF r.database_id = database_id] AS own
      FROM distinct_captures JOIN db_catalog USING (server) WHERE is_full)
