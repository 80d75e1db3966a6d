-- uses: capture_settings, node_cpus
WITH counted AS (
    SELECT server, captured_at, coalesce(sum(all_cpus), 0)::BIGINT AS cpus,
           coalesce(sum(online), 0)::BIGINT AS online_cpus, count(parent_node_id) AS nodes,
           cpu_count // nullif(hyperthread_ratio, 0) AS sockets,
           coalesce(nullif(configured['affinity64 mask'], 0), -1)::BIT::VARCHAR AS high_bits,
           coalesce(nullif(configured['affinity mask'], 0), -1)::BIT::VARCHAR AS low_bits
    FROM capture_settings LEFT JOIN node_cpus USING (server, captured_at)
    GROUP BY ALL
), spelled AS (
    SELECT *, right(repeat('1', cpus) || right(high_bits, 32) || right(low_bits, 32), cpus) AS digits,
           ceil(cpus / nullif(nodes, 0))::BIGINT AS width
    FROM counted
)
SELECT server, captured_at, cpus, online_cpus, nodes, sockets,
       array_to_string([substr(digits, place, width) FOR place IN generate_series(1, cpus, width)], '_') AS affinity
FROM spelled
