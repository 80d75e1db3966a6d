"""Server inventory: version, settings, databases, replicas, linked servers, resource pools, features and triggers."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fleetpulse.functions import facts as fact
from fleetpulse.functions.times import MINUTE, boundaries_crossed
from fleetpulse.functions.units import kb_to_mb
from fleetpulse.keys import CAPTURE_KEY, DATABASE
from fleetpulse.operators.captures import explode_capture_entries, select_capture_facts
from fleetpulse.operators.catalog import (
    LAST_SYSTEM_DATABASE_ID,
    get_catalog_objects,
    get_database_names,
    with_database_name,
)
from fleetpulse.operators.timeline import merge_runs

# System database IDs. The principals in master are the server's logins.
MASTER_DATABASE_ID = 1
TEMPDB_AND_MODEL_DATABASE_IDS = (2, 3)

PRIMARY_ROLE = 1
SECONDARY_ROLE = 2
WILDCARD_LOGIN = "local or wildcard"

_CAPTURE_DATABASE_KEYS = [*CAPTURE_KEY, "database_id"]
_IS_HADR_ENABLED = f"{fact.server_property('IsHadrEnabled')} = '1'"


def validate_database_ids(database_ids: Iterable[int] | None) -> list[int] | None:
    """Return ``database_ids`` as a list, or None (meaning all databases) if it is None.

    Raises ``ValueError`` unless it is None or a non-empty iterable of positive integers.
    """
    if database_ids is None:
        return None
    ids = list(database_ids) if isinstance(database_ids, Iterable) else []
    if not ids or any(
        type(database_id) is not int or database_id < 1 for database_id in ids
    ):
        raise ValueError(
            f"a database scope must list positive database ids, not {database_ids!r}"
        )
    return ids


def filter_by_database_ids(
    df: DataFrame, database_ids: Iterable[int] | None
) -> DataFrame:
    """Filter to the given databases plus the system databases. Return all rows if ``database_ids`` is None."""
    ids = validate_database_ids(database_ids)
    database_id = col("database_id")
    return (
        df
        if ids is None
        else df.where((database_id <= LAST_SYSTEM_DATABASE_ID) | database_id.isin(ids))
    )


def flag_eligible_databases(
    captures: DataFrame, catalog: DataFrame, database_ids: Iterable[int] | None = None
) -> DataFrame:
    """Return one row per full capture and database, flagging online user databases that accept connections."""
    databases = filter_by_database_ids(catalog, database_ids).selectExpr(
        *DATABASE, "name", "state"
    )
    replica_roles = fact.only(
        "replicas", "database_id", "role", "secondary_role_allow_connections"
    )
    is_unreadable = f"replica_role = {SECONDARY_ROLE} AND array_contains(own.secondary_role_allow_connections, 0)"
    return (
        select_capture_facts(captures.where("is_full"), f"{replica_roles} AS replicas")
        .join(databases, "server")
        .selectExpr(
            "*", "filter(replicas, replica -> replica.database_id = database_id) AS own"
        )
        .selectExpr(
            "*",
            f"array_min(transform(own.role, role -> coalesce(role, {PRIMARY_ROLE}))) AS replica_role",
        )
        .selectExpr(
            *_CAPTURE_DATABASE_KEYS,
            "name AS database_name",
            "replica_role",
            f"state <=> 0 AND database_id > {LAST_SYSTEM_DATABASE_ID} AND ({is_unreadable}) IS NOT TRUE AS is_eligible",
        )
        .fillna(PRIMARY_ROLE, ["replica_role"])
    )


def build_server_profile(captures: DataFrame) -> DataFrame:
    """Return the version, uptime, platform, size, main settings and count of settings pending a restart per capture."""
    return select_capture_facts(
        captures,
        f"{fact.MAJOR_VERSION} AS major",
        f"{fact.MINOR_VERSION} AS minor",
        f"{fact.BUILD} AS build",
        f"{boundaries_crossed('start_time', 'captured_at', MINUTE)} AS uptime_minutes",
        f"{fact.server_property('Edition')} AS edition",
        f"{fact.server_property('HostPlatform')} AS host_platform",
        f"{fact.server_property('OsVersion')} AS os_version",
        f"{fact.server_property('IsClustered')} = '1' AS is_clustered",
        f"{fact.server_property('BufferPoolExtensionState')} = '5' AS has_pool_extension",
        "cpu_count",
        f"{fact.RAM_MB} AS ram_mb",
        f"{kb_to_mb('committed_kb')} AS committed_mb",
        f"{fact.running_value(fact.MAX_PARALLELISM)} AS maxdop",
        f"{fact.running_value(fact.MAX_MEMORY)} AS max_memory_mb",
        "coalesce(array_size(filter(config, c -> c.value != c.value_in_use)), 0L) AS pending_settings",
    )


def with_database_counts(profiles: DataFrame, eligibility: DataFrame) -> DataFrame:
    """Add ``database_count`` and ``eligible_count`` per full capture from the output of ``flag_eligible_databases``."""
    counts = eligibility.groupBy(*CAPTURE_KEY).agg(
        expr("count(*) AS database_count"),
        expr("count_if(is_eligible) AS eligible_count"),
    )
    return profiles.join(counts, CAPTURE_KEY, "left").fillna(
        0, ["database_count", "eligible_count"]
    )


def get_server_settings(captures: DataFrame) -> DataFrame:
    """Return each setting's configured and running value per capture. ``is_pending`` flags those awaiting a restart."""
    return explode_capture_entries(captures, "config").selectExpr(
        *CAPTURE_KEY,
        "name AS setting_name",
        "value AS configured_value",
        "value_in_use",
        "(value != value_in_use) IS TRUE AS is_pending",
    )


def build_config_history(captures: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each setting, with one row per run of captures with unchanged values."""
    setting_keys = ["server", "setting_name"]
    snapshots = explode_capture_entries(captures, "config").selectExpr(
        "server",
        "name AS setting_name",
        "captured_at AS valid_from",
        "struct(value, value_in_use) AS opens_with",
        "struct(value, value_in_use) AS continues_with",
        "1L AS captures",
    )
    return merge_runs(
        snapshots, setting_keys, "valid_from", ["sum(captures) AS captures"]
    ).selectExpr(
        *setting_keys,
        "valid_from",
        f"lead(valid_from) OVER (PARTITION BY {', '.join(setting_keys)} ORDER BY valid_from) AS valid_to",
        "opens_with.value AS configured_value",
        "opens_with.value_in_use",
        "captures",
    )


def get_replica_health(
    captures: DataFrame, catalog: DataFrame, local_only: bool = False
) -> DataFrame:
    """Return the sync state, queue sizes, lag and failover readiness of the replicas each HADR server reports."""
    hadr_captures = captures.where(
        f"{_IS_HADR_ENABLED} OR {fact.server_property('EngineEdition')} = '8'"
    )
    replicas = explode_capture_entries(
        hadr_captures,
        "replicas",
        f"{fact.server_property('QuorumState')} AS quorum_state",
    )
    return with_database_name(
        replicas.where("is_local") if local_only else replicas, catalog
    ).selectExpr(
        *_CAPTURE_DATABASE_KEYS,
        "replica_id",
        "database_name",
        "is_local",
        "synchronization_state",
        "synchronization_health",
        "log_send_queue_kb",
        "redo_queue_kb",
        "redo_rate",
        "secondary_lag_seconds",
        "is_failover_ready",
        "quorum_state",
    )


def get_linked_server_logins(captures: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the local-to-remote login mappings of each linked server."""
    links = (
        explode_capture_entries(captures, "linked_servers")
        .where("is_linked")
        .withColumnRenamed("name", "link_name")
    )
    principals = (
        catalog.where(f"database_id = {MASTER_DATABASE_ID}")
        .selectExpr("server", "inline(db_principals)")
        .withColumnRenamed("principal_id", "local_principal_id")
    )
    return (
        explode_capture_entries(captures, "linked_logins")
        .join(links, [*CAPTURE_KEY, "link_id"])
        .join(principals, ["server", "local_principal_id"], "left")
        .selectExpr(
            *CAPTURE_KEY,
            "link_id",
            "local_principal_id",
            "link_name",
            "provider",
            "data_source",
            "is_rpc_out_enabled",
            f"IF(local_principal_id = 0, '{WILDCARD_LOGIN}', name) AS local_principal",
            "uses_self_credential",
            "remote_name",
        )
    )


def get_resource_pool_usage(captures: DataFrame) -> DataFrame:
    """Return the usage and limits of each resource pool, with one row per workload group in the pool."""
    pool_groups = "filter(workload_groups, g -> g.pool_id = pool_id)"
    return (
        explode_capture_entries(captures, "pools", "workload_groups")
        .selectExpr(
            "* EXCEPT (workload_groups)", f"explode_outer({pool_groups}) AS member"
        )
        .selectExpr(
            *CAPTURE_KEY,
            "pool_id",
            "member.group_id",
            "name AS pool_name",
            "max_cpu_percent",
            "max_memory_kb",
            "used_memory_kb",
            "scheduler_mask",
            "total_cpu_usage_ms AS pool_cpu_ms",
            "member.name AS group_name",
            "member.max_dop",
            "member.total_request_count",
            "member.queued_request_count",
            "member.total_cpu_usage_ms AS group_cpu_ms",
        )
    )


def get_feature_usage(
    captures: DataFrame, eligibility: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the edition-specific features used by each database, per full capture."""
    full_captures = captures.where("is_full")
    not_tempdb_or_model = f"database_id NOT IN {TEMPDB_AND_MODEL_DATABASE_IDS}"
    features = (
        full_captures.selectExpr(*CAPTURE_KEY, "inline(features)")
        .where("feature_name IS NOT NULL")
        .join(eligibility.where("is_eligible"), _CAPTURE_DATABASE_KEYS, "left_semi")
    )
    # Always On replicas are only edition-specific before version 13, build 4000.
    legacy_hadr_captures = full_captures.where(
        f"{_IS_HADR_ENABLED} AND NOT {fact.version_at_least(13, 4000)}"
    )
    files = full_captures.selectExpr(
        *CAPTURE_KEY, f"inline({fact.only('files', 'database_id', 'type_desc')})"
    )
    inferred_features = {
        "Always_On": legacy_hadr_captures.selectExpr(
            *CAPTURE_KEY, "explode(replicas.database_id) AS database_id"
        ),
        "DB_Snapshot": full_captures.join(
            catalog.where(f"source_database_id IS NOT NULL AND {not_tempdb_or_model}"),
            "server",
        ),
        "Filestream": files.where(
            f"type_desc = 'FILESTREAM' AND {not_tempdb_or_model}"
        ),
    }
    for feature, databases in inferred_features.items():
        features = features.unionByName(
            databases.selectExpr(
                *_CAPTURE_DATABASE_KEYS, f"'{feature}' AS feature_name"
            )
        )
    return (
        features.distinct()
        .join(get_database_names(catalog), DATABASE)
        .selectExpr(*_CAPTURE_DATABASE_KEYS, "feature_name", "database_name")
    )


def build_trigger_inventory(
    captures: DataFrame, eligibility: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return user-defined triggers: enabled server-level triggers and all table triggers in eligible databases."""
    tables = (
        get_catalog_objects(catalog)
        .where("object_type = 'U' AND schema_name IS NOT NULL")
        .selectExpr(
            *DATABASE,
            "object_id AS parent_id",
            "schema_name",
            "object_name AS table_name",
        )
    )
    return (
        explode_capture_entries(captures, "triggers")
        .where("NOT is_shipped")
        .join(eligibility, _CAPTURE_DATABASE_KEYS, "left")
        .join(tables, [*DATABASE, "parent_id"], "left")
        .where(
            "IF(database_id = 0, NOT is_disabled, is_eligible AND schema_name IS NOT NULL)"
        )
        .selectExpr(
            *_CAPTURE_DATABASE_KEYS,
            "trigger_id",
            "IF(database_id = 0, 'server', 'table') AS trigger_scope",
            "name AS trigger_name",
            "database_name",
            "schema_name",
            "table_name",
            "CASE WHEN database_id = 0 THEN NULL WHEN is_instead_of THEN 'INSTEAD_OF' ELSE 'AFTER' END AS timing",
            "is_disabled",
        )
    )
