-- uses: distinct_details, capture_settings
WITH known AS (
    SELECT * FROM distinct_details JOIN capture_settings USING (server, captured_at)
), networks AS (
    SELECT server, captured_at, lower(n.member_name) AS owner, n.is_public,
           CASE WHEN n.subnet_mask IS NULL THEN n.subnet_ip ELSE n.subnet_ip || '/' || n.subnet_mask END AS reading
    FROM (SELECT server, captured_at, unnest(cluster_networks) AS n FROM known)
), readings AS (
    SELECT server, captured_at, owner, string_agg(DISTINCT reading, ',' ORDER BY reading) AS every_one,
           string_agg(DISTINCT reading, ',' ORDER BY reading) FILTER (WHERE is_public) AS public_ones
    FROM networks GROUP BY ALL
), members AS (
    SELECT *, lower(m.member_name) AS owner
    FROM (SELECT server, captured_at, hadr_cluster, unnest(cluster_members) AS m FROM known
          WHERE major > 10 AND (property['IsHadrEnabled'] = '1' OR property['EngineEdition'] = '8'))
)
SELECT server, captured_at, 'node' AS kind, n.node_name AS member_name, n.state, n.is_current_owner
FROM (SELECT server, captured_at, unnest(cluster_nodes) AS n FROM known WHERE property['IsClustered'] = '1')
UNION ALL BY NAME
SELECT server, captured_at, 'member' AS kind, m.member_name, m.state, m.member_type, m.quorum_votes,
       hadr_cluster.cluster_name, hadr_cluster.quorum_type, hadr_cluster.quorum_state,
       coalesce(every_one, '') AS subnets, coalesce(public_ones, '') AS public_subnets
FROM members LEFT JOIN readings USING (server, captured_at, owner)
