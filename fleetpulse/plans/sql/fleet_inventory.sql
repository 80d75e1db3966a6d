-- uses: server_profile, eligible_databases
SELECT p.*, (SELECT count(*) FROM db_catalog d WHERE d.server = p.server) AS database_count,
       (SELECT count(*) FROM eligible_databases e
        WHERE e.server = p.server AND e.captured_at = p.captured_at AND is_eligible) AS eligible_count
FROM server_profile p
WHERE captured_at = (SELECT max(c.captured_at) FROM captures c WHERE c.server = p.server AND is_full)
