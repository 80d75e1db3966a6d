"""Extract server details from full captures: cluster membership, process and node memory, and database options."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from fleetpulse.functions import facts as fact
from fleetpulse.functions.text import translate
from fleetpulse.functions.units import kb_to_mb
from fleetpulse.keys import CAPTURE_KEY, DATABASE
from fleetpulse.operators.captures import explode_capture_entries, select_capture_facts
from fleetpulse.operators.health import extract_server_facts
from fleetpulse.operators.inventory import validate_database_ids
from fleetpulse.operators.repeats import drop_repeats
from fleetpulse.operators.timeline import with_run_start

HADR_MANAGER_STATES = {0: "pending", 1: "running", 2: "failed"}

# Memory nodes with this id or higher are reserved for the dedicated admin connection.
MIN_ADMIN_NODE_ID = 64


def extract_cluster_facts(details: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the details of each known capture with ``is_clustered`` and ``has_availability_groups`` flags."""
    hadr_enabled = f"{fact.server_property('IsHadrEnabled')} = '1' OR {fact.server_property('EngineEdition')} = '8'"
    flags = select_capture_facts(
        captures,
        f"{fact.server_property('IsClustered')} <=> '1' AS is_clustered",
        f"({fact.MAJOR_VERSION} > 10 AND ({hadr_enabled})) IS TRUE AS has_availability_groups",
    )
    return drop_repeats(details, CAPTURE_KEY).join(flags, CAPTURE_KEY)


def get_cluster_status(cluster_facts: DataFrame) -> DataFrame:
    """Return the cluster flags and HADR manager status for each row from ``extract_cluster_facts``."""
    status = f"IF(has_availability_groups, {translate('hadr_manager_status', HADR_MANAGER_STATES)}, NULL) AS manager_status"
    return cluster_facts.selectExpr(
        *CAPTURE_KEY, "is_clustered", "has_availability_groups", status
    )


def cluster_members(cluster_facts: DataFrame) -> DataFrame:
    """Return one row per failover cluster ``node`` and per availability group cluster ``member``."""

    def subnets_sql(condition: str) -> str:
        member_networks = f"filter(cluster_networks, n -> lower(n.member_name) = lower(member.member_name) AND {condition})"
        subnets = f"transform({member_networks}, n -> n.subnet_ip || coalesce('/' || n.subnet_mask, ''))"
        return f"coalesce(array_join(sort_array(array_distinct({subnets})), ','), '')"

    nodes = (
        cluster_facts.where("is_clustered")
        .selectExpr(*CAPTURE_KEY, "'node' AS kind", "inline(cluster_nodes)")
        .withColumnRenamed("node_name", "member_name")
    )
    members = (
        cluster_facts.where("has_availability_groups")
        .selectExpr("*", "explode(cluster_members) AS member")
        .selectExpr(
            *CAPTURE_KEY,
            "'member' AS kind",
            "member.*",
            "hadr_cluster.*",
            f"{subnets_sql('true')} AS subnets",
            f"{subnets_sql('n.is_public')} AS public_subnets",
        )
    )
    return nodes.unionByName(members, allowMissingColumns=True)


def _extract_memory_facts(details: DataFrame, captures: DataFrame) -> DataFrame:
    """Return each full capture's server facts with ``process_memory`` and its non-admin nodes as ``own_nodes``."""
    non_admin_nodes = (
        f"filter(memory_nodes, node -> node.memory_node_id < {MIN_ADMIN_NODE_ID})"
    )
    return (
        extract_server_facts(captures.where("is_full"))
        .join(
            select_capture_facts(details, "process_memory", "memory_nodes"),
            CAPTURE_KEY,
            "left",
        )
        .selectExpr(
            "*", f"IF(nodes > 1 AND major >= 10, {non_admin_nodes}, NULL) AS own_nodes"
        )
    )


def summarize_server_memory(details: DataFrame, captures: DataFrame) -> DataFrame:
    """Summarize memory limits, process memory usage and its distribution across nodes for each full capture."""
    size_fields = (
        "physical_in_use",
        "large_pages",
        "vas_total",
        "vas_reserved",
        "vas_committed",
        "vas_available",
    )
    passthrough_fields = (
        "page_fault_count",
        "memory_utilization_pct",
        "is_physical_memory_low",
        "is_virtual_memory_low",
    )
    foreign_kb = "aggregate(own_nodes.foreign_committed_kb, bigint(NULL), (total, kb) -> coalesce(total + kb, total, kb))"
    return _extract_memory_facts(details, captures).selectExpr(
        *CAPTURE_KEY,
        *("max_mb", "min_mb", "ram_mb", "free_mb"),
        f"{kb_to_mb('committed_target_kb')} AS commit_target_mb",
        f"{kb_to_mb('committed_kb')} AS committed_mb",
        f"{kb_to_mb('locked_page_allocations_kb')} AS locked_pages_mb",
        *(
            f"{kb_to_mb(f'process_memory.{field}_kb')} AS {field}_mb"
            for field in size_fields
        ),
        *(f"process_memory.{field}" for field in passthrough_fields),
        "coalesce(array_size(own_nodes), 0L) AS node_count",
        f"{kb_to_mb('array_min(own_nodes.vas_committed_kb)')} AS min_node_mb",
        f"{kb_to_mb('array_max(own_nodes.vas_committed_kb)')} AS max_node_mb",
        f"{kb_to_mb(foreign_kb)} AS foreign_mb",
    )


def memory_nodes(details: DataFrame, captures: DataFrame) -> DataFrame:
    """Return one row of metrics per non-admin memory node, for captures of multi-node servers."""
    return _extract_memory_facts(details, captures).selectExpr(
        *CAPTURE_KEY, "inline(own_nodes)"
    )


def database_options(
    details: DataFrame, catalog: DataFrame, database_ids: Iterable[int] | None = None
) -> DataFrame:
    """Return each database's options per capture, with the time its current ``log_reuse_wait`` began."""
    options = explode_capture_entries(details, "database_options")
    if selected_ids := validate_database_ids(database_ids):
        options = options.where(col("database_id").isin(selected_ids))
    leading_cols = [
        *CAPTURE_KEY,
        "database_id",
        "database_name",
        "recovery_model",
        "owner_name",
        "create_date",
        "log_reuse_wait",
    ]
    return (
        with_run_start(options, DATABASE, "captured_at", "log_reuse_wait")
        .join(
            catalog.selectExpr(*DATABASE, "name AS database_name", "recovery_model"),
            DATABASE,
            "left",
        )
        .selectExpr(
            *leading_cols,
            "IF(log_reuse_wait != 'NOTHING', run_start, NULL) AS log_wait_since",
            *(column for column in options.columns if column not in leading_cols),
        )
    )
