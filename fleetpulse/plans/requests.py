"""Request-level reports: statements, query plans, execution history, resource usage and transactions."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.keys import REQUEST_KEY
from fleetpulse.operators import requests, transactions, usage
from fleetpulse.operators.captures import get_previous_captures
from fleetpulse.operators.catalog import with_database_name
from fleetpulse.operators.presentation import sort_captures
from fleetpulse.operators.statements import (
    BATCH_PLAN,
    STATEMENT_PLAN_KEYS,
    resolve_per_distinct_key,
    with_statement,
)
from fleetpulse.sources.telemetry import Source, Telemetry

DIAGNOSTIC_COLUMNS = [
    *REQUEST_KEY,
    "database_name",
    "status",
    "total_elapsed_time",
    "cpu_time",
    "logical_reads_mb",
    "eta",
    "wait_type",
    "wait_resource",
    "isolation_label",
    "requested_kb",
    "granted_kb",
    "grant_wait_ms",
    "user_temp_mb",
    "internal_temp_mb",
    "workload_group",
    "statement",
    "query_plan",
]


def request_diagnostics_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return user requests with their memory grant, tempdb usage, ETA, statement and plan, longest-running first."""
    fleet = Telemetry.open(spark, source)

    def with_statement_and_plan(keys_df: DataFrame) -> DataFrame:
        enriched_df = with_statement(keys_df, fleet.plan_cache, also=["plans"])
        return enriched_df.selectExpr(
            *keys_df.columns, "statement", f"{BATCH_PLAN} AS query_plan"
        )

    df = requests.build_request_diagnostics(
        fleet.requests, fleet.sessions, fleet.tasks, fleet.captures
    )
    df = requests.with_workload_group(
        with_database_name(df, fleet.db_catalog), fleet.captures
    )
    sort_order = [
        "total_elapsed_time desc",
        "logical_reads desc",
        "session_id",
        "request_id",
    ]
    return sort_captures(
        resolve_per_distinct_key(
            df, STATEMENT_PLAN_KEYS, with_statement_and_plan, fleet.requests
        ),
        sort_order,
    ).selectExpr(*DIAGNOSTIC_COLUMNS)


def running_statements(spark: SparkSession, source: Source) -> DataFrame:
    """Extract each request's running statement from its cached batch text."""
    fleet = Telemetry.open(spark, source)
    return requests.get_running_statements(fleet.requests, fleet.plan_cache)


def request_plans(spark: SparkSession, source: Source) -> DataFrame:
    """Return each request's live plan, falling back to its cached statement and batch plans."""
    fleet = Telemetry.open(spark, source)
    return requests.request_plans(fleet.requests, fleet.plan_cache)


def outer_commands(spark: SparkSession, source: Source) -> DataFrame:
    """Return the command submitted by the client for each running request."""
    fleet = Telemetry.open(spark, source)
    return requests.get_outer_commands(fleet.requests, fleet.sessions)


def request_vs_average(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each running statement's elapsed time with its historical average."""
    fleet = Telemetry.open(spark, source)
    return requests.compare_elapsed_to_average(fleet.requests, fleet.plan_cache)


def task_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate task I/O, context switches and thread CPU per request."""
    return usage.task_totals(Telemetry.open(spark, source).tasks).drop(
        "tempdb_allocations", "tempdb_current"
    )


def tempdb_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return total allocated and currently used tempdb space per request or idle session."""
    fleet = Telemetry.open(spark, source)
    return usage.tempdb_usage(fleet.requests, fleet.sessions, fleet.tasks)


def counter_deltas(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each request's resource usage since the server's previous capture."""
    fleet = Telemetry.open(spark, source)
    return usage.counter_deltas(
        fleet.requests, fleet.tasks, get_previous_captures(fleet.captures)
    )


def open_transactions(spark: SparkSession, source: Source) -> DataFrame:
    """Return active user transactions with their age and their session's running batch."""
    fleet = Telemetry.open(spark, source)
    return transactions.open_transactions(
        fleet.captures, fleet.requests, fleet.plan_cache, fleet.db_catalog
    )


def transaction_log_usage(spark: SparkSession, source: Source) -> DataFrame:
    """Return transaction log usage per database for each request or idle session."""
    fleet = Telemetry.open(spark, source)
    return transactions.transaction_log_usage(
        fleet.captures, fleet.requests, fleet.db_catalog
    )
