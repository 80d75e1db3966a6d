-- uses: capture_settings, database_names
SELECT server, captured_at, database_id, replica_id, database_name, is_local, synchronization_state,
       synchronization_health, log_send_queue_kb, redo_queue_kb, redo_rate, secondary_lag_seconds, is_failover_ready,
       property['QuorumState'] AS quorum_state
FROM (SELECT server, captured_at, property, unnest(replicas, recursive := true) FROM capture_settings)
LEFT JOIN database_names USING (server, database_id)
WHERE property['IsHadrEnabled'] = '1' OR property['EngineEdition'] = '8'
