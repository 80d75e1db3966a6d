"""Explicit schemas for all landing tables.

Schemas are never inferred. Columns that older server versions do not export are read as typed nulls.
"""

_CAPTURE_FIELDS = "server STRING, captured_at TIMESTAMP"
_OFFSET_FIELDS = "statement_start_offset BIGINT, statement_end_offset BIGINT"
_TEMP_PAGE_FIELDS = "user_alloc BIGINT, user_dealloc BIGINT, internal_alloc BIGINT, internal_dealloc BIGINT"
_PLAN_STRUCT = f"STRUCT<plan_handle STRING, {_OFFSET_FIELDS}, query_plan STRING>"
_SETTINGS_STRUCT = """STRUCT<
    language STRING, date_format STRING, date_first BIGINT, quoted_identifier BOOLEAN, arithabort BOOLEAN,
    ansi_null_dflt_on BOOLEAN, ansi_defaults BOOLEAN, ansi_warnings BOOLEAN, ansi_padding BOOLEAN,
    ansi_nulls BOOLEAN, concat_null_yields_null BOOLEAN, lock_timeout BIGINT, deadlock_priority BIGINT,
    row_count BIGINT>"""

EVENT_LOG = """
    event_id BIGINT, server STRING, event_name STRING, event_data STRING, file_name STRING,
    file_offset BIGINT, landed_at TIMESTAMP"""

DDL_MESSAGES = (
    "message_id BIGINT, server STRING, landed_at TIMESTAMP, message_body STRING"
)

CAPTURES = f"""
    {_CAPTURE_FIELDS}, capture_seq BIGINT, is_full BOOLEAN, collector_session_id BIGINT, ms_ticks BIGINT,
    start_time TIMESTAMP, packed_version BIGINT, cpu_count BIGINT, hyperthread_ratio BIGINT,
    max_workers_count BIGINT, committed_kb BIGINT, committed_target_kb BIGINT,
    total_physical_memory_kb BIGINT, available_physical_memory_kb BIGINT,
    locked_page_allocations_kb BIGINT, sql_memory_model BIGINT,
    config ARRAY<STRUCT<name STRING, value BIGINT, value_in_use BIGINT>>,
    properties ARRAY<STRUCT<name STRING, value STRING>>,
    counters ARRAY<STRUCT<counter_name STRING, instance_name STRING, cntr_value BIGINT>>,
    schedulers ARRAY<STRUCT<
        scheduler_id BIGINT, cpu_id BIGINT, parent_node_id BIGINT, is_online BOOLEAN, status STRING,
        active_workers_count BIGINT, runnable_tasks_count BIGINT, work_queue_count BIGINT,
        current_workers_count BIGINT>>,
    semaphores ARRAY<STRUCT<
        pool_id BIGINT, semaphore_id BIGINT, target_kb BIGINT, max_target_kb BIGINT, total_kb BIGINT,
        available_kb BIGINT, granted_kb BIGINT, used_kb BIGINT, grantee_count BIGINT, waiter_count BIGINT,
        timeout_error_count BIGINT, forced_grant_count BIGINT>>,
    grants ARRAY<STRUCT<
        session_id BIGINT, request_id BIGINT, request_time TIMESTAMP, grant_time TIMESTAMP,
        requested_kb BIGINT, granted_kb BIGINT, ideal_kb BIGINT, required_kb BIGINT, used_kb BIGINT,
        max_used_kb BIGINT, wait_order BIGINT, wait_time_ms BIGINT, dop BIGINT, plan_handle STRING>>,
    active_transactions ARRAY<STRUCT<
        transaction_id BIGINT, name STRING, transaction_begin_time TIMESTAMP, transaction_state BIGINT>>,
    database_transactions ARRAY<STRUCT<
        transaction_id BIGINT, database_id BIGINT, begin_time TIMESTAMP, log_record_count BIGINT,
        log_bytes_used BIGINT>>,
    session_transactions ARRAY<STRUCT<
        session_id BIGINT, transaction_id BIGINT, is_user_transaction BOOLEAN, is_snapshot BOOLEAN>>,
    endpoints ARRAY<STRUCT<endpoint_id BIGINT, name STRING>>,
    pools ARRAY<STRUCT<
        pool_id BIGINT, name STRING, max_cpu_percent BIGINT, max_memory_kb BIGINT, used_memory_kb BIGINT,
        total_cpu_usage_ms BIGINT, scheduler_mask BIGINT>>,
    workload_groups ARRAY<STRUCT<
        group_id BIGINT, pool_id BIGINT, name STRING, max_dop BIGINT, total_request_count BIGINT,
        queued_request_count BIGINT, total_cpu_usage_ms BIGINT>>,
    files ARRAY<STRUCT<
        database_id BIGINT, file_id BIGINT, name STRING, type_desc STRING, state_desc STRING, size BIGINT,
        max_size BIGINT, growth BIGINT, is_percent_growth BOOLEAN, volume_mount_point STRING,
        volume_total_bytes BIGINT, volume_available_bytes BIGINT>>,
    version_store ARRAY<STRUCT<database_id BIGINT, reserved_space_kb BIGINT>>,
    trace ARRAY<STRUCT<
        event_class BIGINT, database_id BIGINT, file_name STRING, pages BIGINT, duration_us BIGINT,
        start_time TIMESTAMP, end_time TIMESTAMP>>,
    backups ARRAY<STRUCT<
        backup_set_id BIGINT, database_name STRING, type STRING, is_copy_only BOOLEAN,
        backup_start_date TIMESTAMP, backup_finish_date TIMESTAMP, backup_size BIGINT,
        compressed_backup_size BIGINT>>,
    clerks ARRAY<STRUCT<
        type STRING, pages_kb BIGINT, virtual_memory_committed_kb BIGINT, shared_memory_committed_kb BIGINT,
        awe_allocated_kb BIGINT>>,
    caches ARRAY<STRUCT<cache_address STRING, name STRING, type STRING, pages_kb BIGINT, entries_count BIGINT>>,
    clock_hands ARRAY<STRUCT<
        cache_address STRING, clock_hand STRING, clock_status STRING, rounds_count BIGINT,
        removed_all_rounds_count BIGINT, updated_last_round_count BIGINT, last_tick_time BIGINT>>,
    memory_consumers ARRAY<STRUCT<
        consumer_id BIGINT, database_id BIGINT, object_id BIGINT, allocated_bytes BIGINT, used_bytes BIGINT>>,
    table_memory ARRAY<STRUCT<
        database_id BIGINT, object_id BIGINT, table_allocated_kb BIGINT, table_used_kb BIGINT,
        index_allocated_kb BIGINT, index_used_kb BIGINT>>,
    replicas ARRAY<STRUCT<
        database_id BIGINT, replica_id STRING, is_local BOOLEAN, role BIGINT,
        secondary_role_allow_connections BIGINT, synchronization_state STRING, synchronization_health STRING,
        log_send_queue_kb BIGINT, redo_queue_kb BIGINT, redo_rate BIGINT, secondary_lag_seconds BIGINT,
        is_failover_ready BOOLEAN>>,
    linked_servers ARRAY<STRUCT<
        link_id BIGINT, name STRING, provider STRING, data_source STRING, is_linked BOOLEAN,
        is_rpc_out_enabled BOOLEAN>>,
    linked_logins ARRAY<STRUCT<
        link_id BIGINT, local_principal_id BIGINT, uses_self_credential BOOLEAN, remote_name STRING>>,
    triggers ARRAY<STRUCT<
        database_id BIGINT, trigger_id BIGINT, name STRING, parent_id BIGINT, is_disabled BOOLEAN,
        is_instead_of BOOLEAN, is_shipped BOOLEAN>>,
    features ARRAY<STRUCT<database_id BIGINT, feature_name STRING>>"""

PROCESSES = f"""
    {_CAPTURE_FIELDS}, spid BIGINT, ecid BIGINT, request_id BIGINT, status STRING, cmd STRING, blocked BIGINT,
    lastwaittype STRING, waitresource STRING, waittime BIGINT, dbid BIGINT, open_tran BIGINT, memusage BIGINT,
    hostprocess STRING, hostname STRING, loginame STRING, program_name STRING, login_time TIMESTAMP,
    last_batch TIMESTAMP, sql_handle STRING, stmt_start BIGINT, stmt_end BIGINT"""

SESSIONS = f"""
    {_CAPTURE_FIELDS}, session_id BIGINT, login_time TIMESTAMP, status STRING, host_name STRING, program_name STRING,
    login_name STRING, host_process_id BIGINT, is_user_process BOOLEAN, last_request_start_time TIMESTAMP,
    last_request_end_time TIMESTAMP, cpu_time BIGINT, reads BIGINT, logical_reads BIGINT, writes BIGINT,
    transaction_isolation_level BIGINT, group_id BIGINT, endpoint_id BIGINT, most_recent_sql_handle STRING,
    {_TEMP_PAGE_FIELDS}, input_buffer STRUCT<start_time TIMESTAMP, event_info STRING>, settings {_SETTINGS_STRUCT}"""

REQUESTS = f"""
    {_CAPTURE_FIELDS}, session_id BIGINT, request_id BIGINT, start_time TIMESTAMP, status STRING, command STRING,
    database_id BIGINT, blocking_session_id BIGINT, wait_type STRING, wait_time BIGINT, wait_resource STRING,
    sql_handle STRING, plan_handle STRING, {_OFFSET_FIELDS}, cpu_time BIGINT, total_elapsed_time BIGINT,
    reads BIGINT, logical_reads BIGINT, writes BIGINT, granted_query_memory BIGINT, percent_complete DOUBLE,
    estimated_completion_time BIGINT, transaction_id BIGINT, transaction_isolation_level BIGINT, dop BIGINT,
    parallel_worker_count BIGINT, live_plan {_PLAN_STRUCT}, settings {_SETTINGS_STRUCT}"""

TASKS = f"""
    {_CAPTURE_FIELDS}, task_address STRING, session_id BIGINT, request_id BIGINT, task_state STRING,
    pending_io_count BIGINT, context_switches_count BIGINT, wait_resumed_ms_ticks BIGINT,
    usermode_time BIGINT, kernel_time BIGINT, {_TEMP_PAGE_FIELDS},
    waits ARRAY<STRUCT<
        wait_type STRING, wait_duration_ms BIGINT, blocking_session_id BIGINT, resource_description STRING>>"""

LOCK_REQUESTS = f"""
    {_CAPTURE_FIELDS}, request_session_id BIGINT, request_request_id BIGINT, resource_type STRING,
    resource_subtype STRING, resource_database_id BIGINT, resource_description STRING,
    resource_associated_entity_id BIGINT, request_mode STRING, request_status STRING"""

RING_RECORDS = (
    f"{_CAPTURE_FIELDS}, ring_buffer_type STRING, ticks BIGINT, record STRING"
)

BUFFER_PAGES = f"""
    {_CAPTURE_FIELDS}, database_id BIGINT, file_id BIGINT, page_id BIGINT, numa_node BIGINT, row_count BIGINT,
    free_space_in_bytes BIGINT, read_microsec BIGINT, is_in_bpool_extension BOOLEAN"""

PLAN_CACHE = f"""
    server STRING, sql_handle STRING, text STRING, database_id BIGINT, object_id BIGINT, plans ARRAY<{_PLAN_STRUCT}>,
    stats ARRAY<STRUCT<
        kind STRING, plan_handle STRING, {_OFFSET_FIELDS}, database_id BIGINT, cached_time TIMESTAMP,
        last_execution_time TIMESTAMP, execution_count BIGINT, total_elapsed_time BIGINT,
        total_worker_time BIGINT, total_logical_reads BIGINT, total_physical_reads BIGINT,
        total_logical_writes BIGINT, last_elapsed_time BIGINT, min_worker_time BIGINT, max_worker_time BIGINT>>"""

DB_CATALOG = """
    server STRING, database_id BIGINT, name STRING, state BIGINT, source_database_id BIGINT,
    recovery_model STRING, target_recovery_time BIGINT,
    db_schemas ARRAY<STRUCT<schema_id BIGINT, name STRING>>,
    objects ARRAY<STRUCT<object_id BIGINT, schema_id BIGINT, name STRING, type STRING>>,
    db_indexes ARRAY<STRUCT<object_id BIGINT, index_id BIGINT, name STRING>>,
    db_partitions ARRAY<STRUCT<hobt_id BIGINT, partition_id BIGINT, object_id BIGINT, index_id BIGINT>>,
    allocation_units ARRAY<STRUCT<allocation_unit_id BIGINT, type BIGINT, container_id BIGINT>>,
    db_principals ARRAY<STRUCT<principal_id BIGINT, name STRING>>,
    job_steps ARRAY<STRUCT<job_id STRING, step_id BIGINT, job_name STRING, step_name STRING>>"""

QUERY_PLANS = f"plan_id BIGINT, server STRING, sql_handle STRING, plan_handle STRING, {_OFFSET_FIELDS}, plan_xml STRING"

SERVER_DETAILS = f"""
    {_CAPTURE_FIELDS}, hadr_manager_status BIGINT,
    process_memory STRUCT<
        physical_in_use_kb BIGINT, large_pages_kb BIGINT, vas_total_kb BIGINT, vas_reserved_kb BIGINT,
        vas_committed_kb BIGINT, vas_available_kb BIGINT, page_fault_count BIGINT, memory_utilization_pct BIGINT,
        is_physical_memory_low BOOLEAN, is_virtual_memory_low BOOLEAN>,
    memory_nodes ARRAY<STRUCT<
        memory_node_id BIGINT, processor_group BIGINT, vas_reserved_kb BIGINT, vas_committed_kb BIGINT,
        locked_pages_kb BIGINT, pages_kb BIGINT, foreign_committed_kb BIGINT, shared_reserved_kb BIGINT,
        shared_committed_kb BIGINT>>,
    cluster_nodes ARRAY<STRUCT<node_name STRING, state STRING, is_current_owner BOOLEAN>>,
    shared_drives ARRAY<STRUCT<drive_name STRING>>,
    hadr_cluster STRUCT<cluster_name STRING, quorum_type STRING, quorum_state STRING>,
    cluster_members ARRAY<STRUCT<member_name STRING, member_type STRING, state STRING, quorum_votes BIGINT>>,
    cluster_networks ARRAY<STRUCT<
        member_name STRING, subnet_ip STRING, subnet_mask STRING, is_public BOOLEAN, is_ipv4 BOOLEAN>>,
    database_options ARRAY<STRUCT<
        database_id BIGINT, owner_name STRING, create_date TIMESTAMP, log_reuse_wait STRING,
        compatibility_level BIGINT, collation_name STRING, page_verify STRING, snapshot_isolation STRING,
        delayed_durability STRING, is_auto_close_on BOOLEAN, is_auto_shrink_on BOOLEAN,
        is_auto_create_stats_on BOOLEAN, is_auto_update_stats_on BOOLEAN, is_read_committed_snapshot_on BOOLEAN,
        is_encrypted BOOLEAN, is_trustworthy_on BOOLEAN, is_read_only BOOLEAN, is_query_store_on BOOLEAN>>"""

# System views read by a capture. Each row includes the capture's server and timestamp.
VIEW_SCHEMAS = {
    "processes": PROCESSES,
    "sessions": SESSIONS,
    "requests": REQUESTS,
    "tasks": TASKS,
    "lock_requests": LOCK_REQUESTS,
    "ring_records": RING_RECORDS,
    "buffer_pages": BUFFER_PAGES,
    "server_details": SERVER_DETAILS,
}

SCHEMAS = {
    "event_log": EVENT_LOG,
    "ddl_messages": DDL_MESSAGES,
    "captures": CAPTURES,
    **VIEW_SCHEMAS,
    "plan_cache": PLAN_CACHE,
    "query_plans": QUERY_PLANS,
    "db_catalog": DB_CATALOG,
}
