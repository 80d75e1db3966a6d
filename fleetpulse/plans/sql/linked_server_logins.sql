-- uses: distinct_captures
SELECT server, captured_at, link_id, local_principal_id, name AS link_name, provider, data_source, is_rpc_out_enabled,
       CASE WHEN local_principal_id = 0 THEN 'local or wildcard'
            ELSE [p.name FOR p IN db_principals IF p.principal_id = local_principal_id][1] END AS local_principal,
       uses_self_credential, remote_name
FROM (SELECT server, captured_at, unnest(linked_logins, recursive := true) FROM distinct_captures)
JOIN (SELECT server, captured_at, unnest(linked_servers, recursive := true) FROM distinct_captures)
    USING (server, captured_at, link_id)
LEFT JOIN (SELECT server, db_principals FROM db_catalog WHERE database_id = 1) USING (server)
WHERE is_linked
