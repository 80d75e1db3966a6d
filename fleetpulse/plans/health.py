"""Health reports: best-practice checks, run together or individually with their supporting metrics."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.keys import CAPTURE_KEY
from fleetpulse.operators import advice, health, ring
from fleetpulse.operators.captures import select_capture_facts
from fleetpulse.sources.telemetry import Source, Telemetry


def _load_server_facts(spark: SparkSession, source: Source) -> DataFrame:
    return health.extract_server_facts(Telemetry.open(spark, source).captures)


def _get_cpu_slices(telemetry: Telemetry) -> DataFrame:
    return ring.aggregate_cpu_slices(
        ring.cpu_samples(telemetry.ring_records, telemetry.captures)
    )


def run_health_checks(telemetry: Telemetry) -> DataFrame:
    """Run all checks and return one finding per check and capture, with metrics, problem description and advice."""
    return advice.with_advice(
        health.build_health_findings(
            health.extract_server_facts(telemetry.captures), _get_cpu_slices(telemetry)
        )
    )


def health_report(
    spark: SparkSession, source: Source, include_metrics: bool = False
) -> DataFrame:
    """Return the severity and verdict per check and capture, optionally with observed and recommended values."""
    findings = run_health_checks(Telemetry.open(spark, source)).drop(
        "problem", "advice"
    )
    return findings if include_metrics else findings.drop("observed", "recommended")


def open_health_findings(spark: SparkSession, source: Source) -> DataFrame:
    """Return each server's open findings with their start time, problem description and advice."""
    return advice.get_open_findings(health_report(spark, source))


def processor_topology(spark: SparkSession, source: Source) -> DataFrame:
    """Return each server's processors, NUMA nodes and CPU affinity."""
    topology = health.with_affinity(_load_server_facts(spark, source))
    return topology.selectExpr(
        *CAPTURE_KEY, "cpus", "online_cpus", "nodes", "sockets", "affinity"
    )


def check_parallelism(spark: SparkSession, source: Source) -> DataFrame:
    """Compare the maximum degree of parallelism (MAXDOP) setting with the value recommended for the hardware."""
    return health.check_parallelism(_load_server_facts(spark, source)).selectExpr(
        *CAPTURE_KEY,
        "parallelism AS setting",
        "recommended_parallelism AS recommended",
        "parallelism_verdict AS verdict"
    )


def check_numa_affinity(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether CPU affinity leaves any NUMA node with fewer than two CPUs."""
    results = health.check_numa_affinity(_load_server_facts(spark, source))
    return results.selectExpr(
        *CAPTURE_KEY,
        "nodes",
        "single_cpu_nodes",
        "empty_nodes",
        "numa_verdict AS verdict"
    )


def check_cpu_load(spark: SparkSession, source: Source) -> DataFrame:
    """Check for low idle CPU in any ten-minute window in the two hours before each capture."""
    telemetry = Telemetry.open(spark, source)
    results = health.check_cpu_load(
        select_capture_facts(telemetry.captures), _get_cpu_slices(telemetry)
    )
    return results.selectExpr(
        *CAPTURE_KEY, "idle_pct AS lowest_idle_pct", "load_verdict AS verdict"
    )


def check_memory_limits(spark: SparkSession, source: Source) -> DataFrame:
    """Check the configured maximum and minimum memory against RAM, edition and topology."""
    results = health.check_memory_limits(_load_server_facts(spark, source))
    return results.selectExpr(
        *CAPTURE_KEY, "ram_mb", "max_mb", "min_mb", "max_verdict", "min_verdict"
    )


def check_memory_pressure(spark: SparkSession, source: Source) -> DataFrame:
    """Check whether a server is low on free memory or its committed memory is growing or shrinking."""
    return health.check_memory_pressure(_load_server_facts(spark, source)).selectExpr(
        *CAPTURE_KEY,
        "ram_mb",
        "free_mb",
        "free_verdict",
        "committed_verdict",
        "low_threshold_mb",
        "high_threshold_mb"
    )


def recommend_max_memory(spark: SparkSession, source: Source) -> DataFrame:
    """Recommend a maximum server memory from RAM, worker stacks and edition, and compare it with the setting."""
    return health.check_memory_sizing(_load_server_facts(spark, source)).selectExpr(
        *CAPTURE_KEY,
        "os_reserve_mb",
        "stacks_mb",
        "recommended_mb",
        "max_mb",
        "sizing_verdict AS verdict"
    )


def check_platform(spark: SparkSession, source: Source) -> DataFrame:
    """Check for locked pages in memory and for hardware with a known processor firmware issue."""
    results = health.check_platform(_load_server_facts(spark, source))
    return results.selectExpr(
        *CAPTURE_KEY, "pages_locked", "locked_pages_verdict", "firmware_verdict"
    )
