"""Inventory reports covering servers, databases, files, backups, replicas and features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.keys import CAPTURE_KEY
from fleetpulse.operators import inventory, server_details, storage
from fleetpulse.operators.captures import get_latest_full_captures
from fleetpulse.operators.catalog import get_database_names
from fleetpulse.sources.telemetry import Source, Telemetry


def _flag_eligible_databases(
    fleet: Telemetry, database_ids: Sequence[int] | None = None
) -> DataFrame:
    return inventory.flag_eligible_databases(
        fleet.captures, fleet.db_catalog, database_ids
    )


def _build_server_profiles(captures: DataFrame, eligibility_df: DataFrame) -> DataFrame:
    return inventory.with_database_counts(
        inventory.build_server_profile(captures), eligibility_df
    )


def run_fleet_inventory(
    fleet: Telemetry, database_ids: Sequence[int] | None = None
) -> dict[str, DataFrame]:
    """Build all inventory sections from each server's latest full capture.

    ``database_ids`` filters the database-level sections to the given databases plus the system databases.
    """
    selected_ids = inventory.validate_database_ids(database_ids)
    captures = get_latest_full_captures(fleet.captures)
    catalog = fleet.db_catalog
    eligibility_df = inventory.flag_eligible_databases(captures, catalog, selected_ids)
    backups = storage.get_backups_since_full(captures)
    if selected_ids:
        database_names = get_database_names(
            inventory.filter_by_database_ids(catalog, selected_ids)
        )
        backups = backups.join(
            database_names, ["server", "database_name"], "left_semi"
        ).selectExpr(*backups.columns)
    return {
        "servers": _build_server_profiles(captures, eligibility_df),
        "settings": inventory.get_server_settings(captures),
        "databases": inventory.filter_by_database_ids(
            storage.build_database_inventory(captures, catalog), selected_ids
        ),
        "files": inventory.filter_by_database_ids(
            storage.get_database_files(captures, catalog), selected_ids
        ),
        "volumes": storage.get_volume_space(captures),
        "growth": inventory.filter_by_database_ids(
            storage.get_file_growth_events(captures, catalog), selected_ids
        ),
        "backups": backups,
        "replicas": inventory.filter_by_database_ids(
            inventory.get_replica_health(captures, catalog), selected_ids
        ),
        "linked_servers": inventory.get_linked_server_logins(captures, catalog),
        "pools": inventory.get_resource_pool_usage(captures),
        "triggers": inventory.build_trigger_inventory(
            captures, eligibility_df, catalog
        ),
        "features": inventory.filter_by_database_ids(
            inventory.get_feature_usage(captures, eligibility_df, catalog), selected_ids
        ),
    }


def fleet_inventory(
    spark: SparkSession, source: Source, database_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return one profile per server, built from its latest full capture."""
    selected_ids = inventory.validate_database_ids(database_ids)
    fleet = Telemetry.open(spark, source)
    latest_telemetry = fleet.replace(captures=get_latest_full_captures(fleet.captures))
    return _build_server_profiles(
        latest_telemetry.captures,
        _flag_eligible_databases(latest_telemetry, selected_ids),
    )


def server_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return version, uptime, platform, size and key settings per capture, to track patches and restarts."""
    return inventory.build_server_profile(Telemetry.open(spark, source).captures)


def server_settings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each setting's configured and running values, to identify changes pending a restart."""
    return inventory.get_server_settings(Telemetry.open(spark, source).captures)


def config_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Return the value history of each setting per server."""
    return inventory.build_config_history(Telemetry.open(spark, source).captures)


def eligible_databases(
    spark: SparkSession, source: Source, database_ids: Sequence[int] | None = None
) -> DataFrame:
    """Flag the databases that are eligible for per-database checks."""
    return _flag_eligible_databases(Telemetry.open(spark, source), database_ids)


def database_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return each database with its data, log and version store sizes and its recovery options."""
    fleet = Telemetry.open(spark, source)
    return storage.build_database_inventory(fleet.captures, fleet.db_catalog)


def database_files(spark: SparkSession, source: Source) -> DataFrame:
    """Return each database file with its size, size limit and growth setting."""
    fleet = Telemetry.open(spark, source)
    return storage.get_database_files(fleet.captures, fleet.db_catalog)


def volume_space(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the volumes that hold database files, fullest first."""
    return storage.get_volume_space(Telemetry.open(spark, source).captures)


def file_growth_events(
    spark: SparkSession, source: Source, hours: int = 72
) -> DataFrame:
    """Return recent automatic file resize events and their durations."""
    fleet = Telemetry.open(spark, source)
    return storage.get_file_growth_events(fleet.captures, fleet.db_catalog, hours)


def backups_since_full(spark: SparkSession, source: Source) -> DataFrame:
    """Return each database's restore chain: its latest full backup and all subsequent backups."""
    return storage.get_backups_since_full(Telemetry.open(spark, source).captures)


def backup_exposure_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each database's current and worst historical data loss exposure, using backups from all captures."""
    fleet = Telemetry.open(spark, source)
    return storage.compute_backup_exposure(fleet.captures, fleet.db_catalog)


def database_options(
    spark: SparkSession, source: Source, database_ids: Sequence[int] | None = None
) -> DataFrame:
    """Return each database's options, including its log reuse wait reason and when that wait began."""
    fleet = Telemetry.open(spark, source)
    return server_details.database_options(
        fleet.server_details, fleet.db_catalog, database_ids
    )


def run_cluster_report(fleet: Telemetry) -> dict[str, DataFrame]:
    """Return the cluster ``status``, ``members`` (including nodes), ``shared_drives`` and ``networks`` per capture."""
    cluster_df = server_details.extract_cluster_facts(
        fleet.server_details, fleet.captures
    )
    return {
        "status": server_details.get_cluster_status(cluster_df),
        "members": server_details.cluster_members(cluster_df),
        "shared_drives": cluster_df.where("is_clustered").selectExpr(
            *CAPTURE_KEY, "inline(shared_drives)"
        ),
        "networks": cluster_df.selectExpr(
            *CAPTURE_KEY, "inline(array_distinct(cluster_networks))"
        ),
    }


def cluster_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return each server's failover cluster nodes and availability group members, with state, quorum votes and networks."""
    return run_cluster_report(Telemetry.open(spark, source))["members"]


def run_memory_report(fleet: Telemetry) -> dict[str, DataFrame]:
    """Return memory usage per full capture for all ``servers`` and for the ``nodes`` of multi-node servers."""
    input_dfs = fleet.server_details, fleet.captures
    return {
        "servers": server_details.summarize_server_memory(*input_dfs),
        "nodes": server_details.memory_nodes(*input_dfs),
    }


def server_memory_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return each server's memory limits, process memory usage and distribution across memory nodes."""
    return run_memory_report(Telemetry.open(spark, source))["servers"]


def replica_health(
    spark: SparkSession, source: Source, local_only: bool = False
) -> DataFrame:
    """Return each database replica's synchronization state, queue sizes, lag and failover readiness."""
    fleet = Telemetry.open(spark, source)
    return inventory.get_replica_health(fleet.captures, fleet.db_catalog, local_only)


def linked_server_logins(spark: SparkSession, source: Source) -> DataFrame:
    """Return linked servers and their login mappings."""
    fleet = Telemetry.open(spark, source)
    return inventory.get_linked_server_logins(fleet.captures, fleet.db_catalog)


def resource_pool_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return usage and limits for each resource pool and its workload groups."""
    return inventory.get_resource_pool_usage(Telemetry.open(spark, source).captures)


def feature_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the edition-specific features used by each database."""
    fleet = Telemetry.open(spark, source)
    return inventory.get_feature_usage(
        fleet.captures, _flag_eligible_databases(fleet), fleet.db_catalog
    )


def trigger_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Return user-defined server triggers and table triggers."""
    fleet = Telemetry.open(spark, source)
    return inventory.build_trigger_inventory(
        fleet.captures, _flag_eligible_databases(fleet), fleet.db_catalog
    )
