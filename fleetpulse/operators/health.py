"""CPU and memory best-practice rules, evaluated for every capture.

``extract_server_facts`` reduces each capture to one narrow row. Each ``check_`` function adds metric and verdict
columns to those rows, so all rules run in a single scan. Within a rule the first matching condition applies, and
a comparison with a null fact does not match.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetpulse.functions import facts as fact
from fleetpulse.functions.text import to_integer, translate
from fleetpulse.functions.units import kb_to_mb, safe_int_divide
from fleetpulse.keys import CAPTURE_KEY
from fleetpulse.operators.captures import select_capture_facts
from fleetpulse.operators.ring import LOAD_VERDICT

# Memory limit in MB per edition. Web, Business Intelligence and Standard are keyed by edition id,
# and Express by engine edition. The Enterprise and managed engines have no limit.
EDITION_MEMORY_CAPS_MB = {284895786: 65536, 1293598313: 65536, -1534726760: 131072}
ENGINE_MEMORY_CAPS_MB = {4: 1410}
UNCAPPED_ENGINES = (3, 8)

# Default value of the max server memory setting.
UNSET_MAX_MEMORY_MB = 2147483647

# MB reserved for the operating system, keyed by inclusive upper bound on RAM, with a fallback for larger machines.
OS_RESERVE_MB = {
    2048: 512,
    4096: 819,
    8192: 1228,
    12288: 2048,
    24576: 2560,
    32768: 3072,
}
LARGE_OS_RESERVE_MB = 4096

# Stack size in MB per worker thread by architecture, and the address space reserved by a 32-bit process.
WORKER_STACK_MB = {"X64": 2, "IA64": 4, "X86": 0.5}
X86_RESERVE_MB = 256

# Maps each check name to SQL expressions for its verdict, observed value and recommended value.
FINDING_COLUMNS = {
    "parallelism": ("parallelism_verdict", "parallelism", "recommended_parallelism"),
    "numa_affinity": ("numa_verdict", "single_cpu_nodes + empty_nodes", "0"),
    "cpu_load": ("load_verdict", "100 - idle_pct", "70"),
    "max_memory": ("max_verdict", "max_mb", "least(ram_mb, edition_cap_mb)"),
    "min_memory": ("min_verdict", "min_mb", "NULL"),
    "free_memory": ("free_verdict", "free_mb", "greatest(ceil(ram_mb * 0.06), 193)"),
    "committed_memory": (
        "committed_verdict",
        kb_to_mb("committed_kb"),
        kb_to_mb("committed_target_kb"),
    ),
    "memory_sizing": ("sizing_verdict", "max_mb", "recommended_mb"),
    "locked_pages": (
        "locked_pages_verdict",
        "pages_locked",
        "IF(needs_locked_pages, 1, NULL)",
    ),
    "firmware": ("firmware_verdict", "firmware_verdict = 'warn_affected'", "0"),
    "remote_admin": ("IF(remote_admin = 0, 'info_off', 'ok')", "remote_admin", "1"),
}


def extract_server_facts(captures: DataFrame) -> DataFrame:
    """Return one row per capture with the hardware, version and settings used by the health rules."""
    # Exclude hidden schedulers (ids of 255 and above) and the admin connection's scheduler (node 64).
    visible_schedulers = "filter(schedulers, s -> s.scheduler_id < 255 AND s.parent_node_id < 64 AND s.cpu_id IS NOT NULL)"
    online_per_node = """transform(array_distinct(on_cpus.parent_node_id),
                                   node -> array_size(online) - array_size(array_remove(online, node)))"""
    topology = (
        captures.selectExpr("*", f"coalesce({visible_schedulers}, array()) AS on_cpus")
        .selectExpr("*", "filter(on_cpus, s -> s.is_online).parent_node_id AS online")
        .selectExpr("*", f"{online_per_node} AS online_per_node")
    )
    return select_capture_facts(
        topology,
        "bigint(array_size(on_cpus)) AS cpus",
        "bigint(array_size(online)) AS online_cpus",
        "bigint(array_size(online_per_node)) AS nodes",
        "bigint(array_size(filter(online_per_node, cpus -> cpus = 1))) AS single_cpu_nodes",
        "bigint(array_size(filter(online_per_node, cpus -> cpus = 0))) AS empty_nodes",
        f"{safe_int_divide('cpu_count', 'hyperthread_ratio')} AS sockets",
        f"{fact.MAJOR_VERSION} AS major",
        f"{fact.RAM_MB} AS ram_mb",
        f"{kb_to_mb('available_physical_memory_kb')} AS free_mb",
        "committed_kb",
        "committed_target_kb",
        "locked_page_allocations_kb",
        "max_workers_count",
        f"IF({fact.version_at_least(13, 4000)}, sql_memory_model = 2, locked_page_allocations_kb > 0) AS pages_locked",
        f"{fact.configured_value(fact.MAX_PARALLELISM)} AS parallelism",
        f"{fact.configured_value(fact.MAX_MEMORY)} AS max_mb",
        f"{fact.configured_value(fact.MIN_MEMORY)} AS min_mb",
        f"{fact.configured_value(fact.LOW_AFFINITY_MASK)} AS low_mask",
        f"{fact.configured_value(fact.HIGH_AFFINITY_MASK)} AS high_mask",
        f"{fact.running_value(fact.REMOTE_ADMIN)} AS remote_admin",
        f"{to_integer(fact.server_property('EditionID'))} AS edition_id",
        f"{to_integer(fact.server_property('EngineEdition'))} AS engine_edition",
        f"{to_integer(fact.server_property('LowMemoryThreshold'))} AS custom_threshold_mb",
        f"try_cast({fact.server_property('OsVersion')} AS DECIMAL(38, 18)) AS os_version",
        f"{fact.server_property('IsClustered')} = '1' AS is_clustered",
        f"{fact.server_property('VirtualMachineType')} AS machine_type",
        f"{fact.server_property('Architecture')} AS architecture",
        f"{fact.server_property('HostPlatform')} AS host_platform",
        f"{fact.server_property('BIOSVendor')} AS bios_vendor",
        f"{fact.server_property('ProcessorNameString')} AS processor_name",
    )


def with_affinity(facts: DataFrame) -> DataFrame:
    """Add ``affinity``, a bit string grouped by NUMA node, highest CPU first, where 1 marks a usable CPU."""
    mask = (
        "nullif(CASE WHEN cpu < 32 THEN low_mask WHEN cpu < 64 THEN high_mask END, 0)"
    )
    cpu_bit = f"coalesce(shiftright({mask}, int(cpu % 32)) & 1, 1)"
    separator = "IF(cpu > 0 AND (cpus - cpu) % ceil(cpus / nodes) = 0, '_', '')"
    bit_string = f"array_join(transform(sequence(cpus - 1, 0, -1), cpu -> {cpu_bit} || {separator}), '')"
    return facts.selectExpr("*", f"IF(cpus > 0, {bit_string}, NULL) AS affinity")


def check_parallelism(facts: DataFrame) -> DataFrame:
    """Check that a parallel query fits within one NUMA node. Adds ``recommended_parallelism`` and a verdict."""
    parallelism_limit = """CASE WHEN nodes = 0 THEN NULL
                    WHEN nodes = 1 THEN least(online_cpus, 8)
                    WHEN major < 13 THEN least(ceil(cpus / nodes), 8)
                    WHEN ceil(cpus / nodes) <= 15 THEN ceil(cpus / nodes)
                    ELSE ceil(cpus / nodes / 2) END"""
    return facts.selectExpr(
        "*", f"{parallelism_limit} AS parallelism_limit"
    ).selectExpr(
        "*",
        "IF(nodes > 0, least(parallelism_limit, 16), NULL) AS recommended_parallelism",
        """CASE WHEN parallelism IS NULL OR nodes = 0 THEN 'unknown'
                WHEN parallelism > online_cpus THEN 'warn_exceeds_cpus'
                WHEN nodes = 1 AND online_cpus <= 8
                    THEN IF(parallelism IN (0, online_cpus), 'ok', 'warn_not_recommended')
                WHEN parallelism = 0 OR parallelism > parallelism_limit THEN 'warn_not_recommended'
                ELSE 'ok' END AS parallelism_verdict""",
    )


def check_numa_affinity(facts: DataFrame) -> DataFrame:
    """Check that CPU affinity leaves each NUMA node at least two online CPUs. Adds ``numa_verdict``."""
    return facts.selectExpr(
        "*",
        """CASE WHEN nodes <= 1 THEN 'not_applicable'
                WHEN single_cpu_nodes > 0 THEN 'warn_single_cpu_node'
                WHEN empty_nodes > 0 THEN 'warn_empty_node'
                ELSE 'ok' END AS numa_verdict""",
    )


def check_memory_limits(facts: DataFrame) -> DataFrame:
    """Check the memory limits against RAM, edition and host type. Adds ``max_verdict`` and ``min_verdict``."""
    edition_cap = translate(
        "edition_id",
        EDITION_MEMORY_CAPS_MB,
        default=translate("engine_edition", ENGINE_MEMORY_CAPS_MB),
    )
    return facts.selectExpr("*", f"{edition_cap} AS edition_cap_mb").selectExpr(
        "*",
        f"""CASE WHEN max_mb = {UNSET_MAX_MEMORY_MB} THEN 'warn_default'
                 WHEN max_mb > ram_mb THEN 'warn_above_ram'
                 WHEN max_mb > edition_cap_mb THEN 'warn_above_edition'
                 ELSE 'ok' END AS max_verdict""",
        """CASE WHEN min_mb = 0 AND machine_type = 'HYPERVISOR' THEN 'warn_unset_on_vm'
                WHEN min_mb = 0 AND is_clustered THEN 'info_unset_on_cluster'
                WHEN min_mb = max_mb THEN 'warn_equals_max'
                WHEN nodes <= 1 THEN 'ok'
                WHEN min_mb div nodes > ram_mb div nodes THEN 'warn_foreign_memory'
                ELSE 'ok' END AS min_verdict""",
    )


def check_memory_pressure(facts: DataFrame) -> DataFrame:
    """Check for low free memory and off-target committed memory. Adds two verdicts and the memory signal thresholds."""
    low_threshold = "coalesce(custom_threshold_mb, IF(ram_mb <= 4096, 32, 64))"
    return facts.selectExpr(
        "*",
        f"""CASE WHEN ram_mb > 0 AND {safe_int_divide("free_mb * 100", "ram_mb")} <= 5 THEN 'warn_low_share'
                 WHEN free_mb <= 192 THEN 'warn_low_amount'
                 ELSE 'ok' END AS free_verdict""",
        """CASE WHEN committed_target_kb > committed_kb THEN 'info_growing'
                WHEN committed_target_kb < committed_kb THEN 'info_shrinking'
                ELSE 'ok' END AS committed_verdict""",
        f"{low_threshold} AS low_threshold_mb",
        f"3 * {low_threshold} AS high_threshold_mb",
    )


def check_memory_sizing(facts: DataFrame) -> DataFrame:
    """Check that max memory leaves room for the OS and thread stacks. Adds ``recommended_mb`` and a verdict."""
    os_reserve_cases = " ".join(
        f"WHEN ram_mb <= {ram} THEN {reserve}" for ram, reserve in OS_RESERVE_MB.items()
    )
    edition_cap = translate("edition_id", EDITION_MEMORY_CAPS_MB)
    x86_reserve = f"IF(architecture = 'X86', {X86_RESERVE_MB}, 0)"
    return (
        facts.selectExpr(
            "*",
            f"bigint(CASE {os_reserve_cases} ELSE {LARGE_OS_RESERVE_MB} END) AS os_reserve_mb",
            f"max_workers_count * double({translate('architecture', WORKER_STACK_MB)}) AS stacks_mb",
        )
        .selectExpr(
            "*", f"ram_mb - os_reserve_mb - stacks_mb - {x86_reserve} AS spare_mb"
        )
        .selectExpr(
            "*",
            f"""CASE WHEN ram_mb <= {max(OS_RESERVE_MB)} OR spare_mb IS NULL THEN spare_mb
                     WHEN {edition_cap} IS NOT NULL THEN least(bigint(spare_mb), {edition_cap})
                     WHEN engine_edition IN {UNCAPPED_ENGINES} THEN spare_mb END AS recommended_mb""",
        )
        .selectExpr(
            "*",
            """CASE WHEN stacks_mb IS NULL THEN 'warn_unknown_architecture'
                    WHEN max_mb > recommended_mb THEN 'warn_above_recommended'
                    ELSE 'ok' END AS sizing_verdict""",
        )
    )


def check_platform(facts: DataFrame) -> DataFrame:
    """Check for known platform issues. Adds ``locked_pages_verdict`` and ``firmware_verdict``.

    Older 64-bit systems page out unlocked memory, and HP firmware has a known issue with Xeon E5 processors.
    """
    return facts.selectExpr(
        "*", "upper(architecture) = 'X64' AND os_version < 6 AS needs_locked_pages"
    ).selectExpr(
        "*",
        """CASE WHEN pages_locked IS NULL THEN 'unknown'
                WHEN needs_locked_pages THEN IF(pages_locked, 'info_recommended', 'warn_not_locked')
                WHEN pages_locked AND upper(architecture) = 'X64' AND os_version >= 6 THEN 'info_locked'
                ELSE 'ok' END AS locked_pages_verdict""",
        """CASE WHEN (upper(machine_type) = 'NONE' AND upper(host_platform) = 'WINDOWS') IS NOT TRUE
                    THEN 'not_applicable'
                WHEN upper(bios_vendor) = 'HP' AND processor_name ILIKE '%xeon%e5%' THEN 'warn_affected'
                ELSE 'ok' END AS firmware_verdict""",
    )


HEALTH_RULES = (
    check_parallelism,
    check_numa_affinity,
    check_memory_limits,
    check_memory_pressure,
    check_memory_sizing,
    check_platform,
)


def check_cpu_load(facts: DataFrame, cpu_buckets: DataFrame) -> DataFrame:
    """Check recent ten-minute buckets for low CPU idle time. Adds the minimum ``idle_pct`` and ``load_verdict``."""
    min_idle = cpu_buckets.groupBy(*CAPTURE_KEY).agg(expr("min(idle_pct) AS idle_pct"))
    return facts.join(min_idle, CAPTURE_KEY, "left").selectExpr(
        "*", f"{LOAD_VERDICT} AS load_verdict"
    )


def build_health_findings(facts: DataFrame, cpu_buckets: DataFrame) -> DataFrame:
    """Return one row per capture and check, with its severity, verdict, and observed and recommended values."""
    check_results = check_cpu_load(
        reduce(DataFrame.transform, HEALTH_RULES, facts), cpu_buckets
    )
    stack_args = ", ".join(
        f"'{name}', {verdict}, double({observed}), double({recommended})"
        for name, (verdict, observed, recommended) in FINDING_COLUMNS.items()
    )
    return check_results.selectExpr(
        *CAPTURE_KEY,
        f"stack({len(FINDING_COLUMNS)}, {stack_args}) AS (check_name, verdict, observed, recommended)",
    ).selectExpr(
        *CAPTURE_KEY,
        "check_name",
        """CASE WHEN startswith(verdict, 'warn') THEN 'warning'
                WHEN startswith(verdict, 'info') OR verdict = 'unknown' THEN 'info'
                ELSE 'ok' END AS severity""",
        "verdict",
        "observed",
        "recommended",
    )
