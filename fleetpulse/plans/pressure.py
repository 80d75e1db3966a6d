"""Load and resource pressure reports: CPU history, worker threads, query memory and other memory consumers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.keys import REQUEST_KEY
from fleetpulse.models.cpu_rhythm import forecast_cpu
from fleetpulse.operators import inventory, memory, pressure, ring, waits
from fleetpulse.operators.catalog import with_database_name
from fleetpulse.operators.presentation import sort_captures
from fleetpulse.operators.statements import with_statement
from fleetpulse.plans.workload import TRAINING_CUTOFF
from fleetpulse.sources.telemetry import Source, Telemetry, to_utc

FOCUS_OPTIONS = ("memory", "cpu", "both")

CPU_REQUEST_COLUMNS = [
    *REQUEST_KEY,
    "sort_position",
    "database_name",
    "status",
    "cpu_time",
    "dop",
    "parallel_worker_count",
    "isolation_label",
    "statement",
]


def _build_summary(fleet: Telemetry) -> DataFrame:
    return pressure.summarize_pressure(
        fleet.captures,
        open_grants=pressure.get_open_grants(fleet.captures),
        threadpool_entries=waits.starved_waits(fleet.tasks),
        user_requests=pressure.get_user_requests(fleet.requests, fleet.captures),
        admin_sessions=pressure.find_admin_connection_users(
            fleet.sessions, fleet.captures
        ),
    )


def _get_cpu_requests(fleet: Telemetry) -> DataFrame:
    ranked_df = with_database_name(
        pressure.rank_by_cpu(fleet.requests, fleet.captures), fleet.db_catalog
    )
    return with_statement(ranked_df, fleet.plan_cache).selectExpr(*CPU_REQUEST_COLUMNS)


def run_pressure_report(fleet: Telemetry, focus: str = "both") -> dict[str, DataFrame]:
    """Return the per-capture ``summary`` and other ``admin_users``, plus memory and/or CPU details per ``focus``."""
    if focus not in FOCUS_OPTIONS:
        raise ValueError(
            f"the focus must be one of {', '.join(FOCUS_OPTIONS)}, not {focus!r}"
        )
    sections = {
        "summary": _build_summary(fleet),
        "admin_users": pressure.find_admin_connection_users(
            fleet.sessions, fleet.captures
        ),
    }
    if focus != "cpu":
        sections["semaphores"] = pressure.compute_semaphore_pressure(fleet.captures)
        grants = pressure.get_memory_grants(fleet.captures, fleet.tasks)
        sections["grants"] = sort_captures(grants, ["request_time"])
    if focus != "memory":
        sections["threads"] = pressure.compute_thread_pressure(fleet.captures)
        sections["threadpool_waits"] = sort_captures(
            waits.threadpool_waits(fleet.tasks), ["sort_position"]
        )
        sections["requests"] = sort_captures(
            _get_cpu_requests(fleet), ["sort_position"]
        )
    return sections


def pressure_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report whether the server was low on worker threads or query memory at each capture."""
    return _build_summary(Telemetry.open(spark, source))


def thread_pressure(spark: SparkSession, source: Source) -> DataFrame:
    """Return used and available worker threads and queued work per capture."""
    return pressure.compute_thread_pressure(Telemetry.open(spark, source).captures)


def semaphore_pressure(spark: SparkSession, source: Source) -> DataFrame:
    """Return granted and available query memory and waiting queries per capture."""
    return pressure.compute_semaphore_pressure(Telemetry.open(spark, source).captures)


def memory_grants(spark: SparkSession, source: Source) -> DataFrame:
    """Return active and pending query memory grants with their sessions' waits."""
    fleet = Telemetry.open(spark, source)
    return pressure.get_memory_grants(fleet.captures, fleet.tasks)


def cpu_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return each capture's requests ranked by worker and CPU usage, with their effective isolation level."""
    return _get_cpu_requests(Telemetry.open(spark, source))


def threadpool_waits(spark: SparkSession, source: Source) -> DataFrame:
    """Rank the tasks waiting for a worker thread, longest wait first."""
    return waits.threadpool_waits(Telemetry.open(spark, source).tasks)


def admin_connection_users(spark: SparkSession, source: Source) -> DataFrame:
    """Who else occupies the dedicated admin connection."""
    fleet = Telemetry.open(spark, source)
    return pressure.find_admin_connection_users(fleet.sessions, fleet.captures)


def cpu_samples(spark: SparkSession, source: Source) -> DataFrame:
    """Extract the CPU time series from each capture's ring buffer."""
    fleet = Telemetry.open(spark, source)
    return ring.cpu_samples(fleet.ring_records, fleet.captures)


def latest_cpu_sample(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest CPU sample for each capture."""
    fleet = Telemetry.open(spark, source)
    return ring.get_latest_cpu_sample(fleet.ring_records, fleet.captures)


def cpu_slices(spark: SparkSession, source: Source) -> DataFrame:
    """Return CPU usage for the two hours before each capture, in ten-minute intervals."""
    fleet = Telemetry.open(spark, source)
    return ring.build_dense_cpu_slices(
        ring.cpu_samples(fleet.ring_records, fleet.captures), fleet.captures
    )


def cpu_forecast(
    spark: SparkSession, source: Source, since: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Compare each server's recent hourly CPU load with the forecast from its daily seasonality model."""
    fleet = Telemetry.open(spark, source)
    return forecast_cpu(
        ring.cpu_samples(fleet.ring_records, fleet.captures, keep_repeats=True),
        to_utc(since),
    )


def memory_notifications(spark: SparkSession, source: Source) -> DataFrame:
    """Return resource monitor memory notifications with the memory metrics at event time."""
    fleet = Telemetry.open(spark, source)
    return ring.extract_memory_notifications(fleet.ring_records, fleet.captures)


def oom_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return out-of-memory events with their resource pool and the memory metrics at event time."""
    fleet = Telemetry.open(spark, source)
    return ring.extract_oom_events(fleet.ring_records, fleet.captures)


def buffer_pool_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return buffer pool usage and page density per database."""
    fleet = Telemetry.open(spark, source)
    return memory.compute_buffer_pool_usage(fleet.buffer_pages, fleet.db_catalog)


def memory_clerk_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each server's memory usage broken down by its main consumers."""
    return memory.compute_memory_clerk_usage(Telemetry.open(spark, source).captures)


def cache_clock_activity(spark: SparkSession, source: Source) -> DataFrame:
    """Return cache clock sweeps and evictions under memory pressure."""
    return memory.get_cache_clock_activity(Telemetry.open(spark, source).captures)


def in_memory_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return the memory used by in-memory tables per consumer, per database and in total."""
    fleet = Telemetry.open(spark, source)
    eligibility_df = inventory.flag_eligible_databases(fleet.captures, fleet.db_catalog)
    return memory.compute_in_memory_usage(
        fleet.captures, eligibility_df, fleet.db_catalog
    )
