"""Workload reports: call durations, query frequency, failed calls and plan cache analysis."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.cluster import new_scratch_path
from fleetpulse.models.slow_calls import flag_slow_calls
from fleetpulse.operators import completions, errors, plan_cache
from fleetpulse.operators.events import (
    IS_ACCEPTED,
    INVALID_EVENT_COLUMNS,
    count_invalid_events,
)
from fleetpulse.sources.store import Store
from fleetpulse.sources.telemetry import Source, Telemetry, to_utc

COMPLETION_COLUMNS = [
    "event_id",
    "server",
    "event_name",
    "event_time",
    "cpu_time",
    "duration",
    "logical_reads",
    "object_name",
    "statement",
    "principal_name",
    "database_id",
    "database_name",
    "host_name",
    "is_system",
    "query_hash",
]

# By default, models train on data before this timestamp and score data at or after it.
TRAINING_CUTOFF = datetime(2024, 3, 25, tzinfo=UTC)


def _load_completions(spark: SparkSession, source: Source) -> DataFrame:
    return completions.get_valid_completions(Telemetry.open(spark, source).event_log)


def run_duration_report(fleet: Telemetry, target: str) -> dict[str, DataFrame]:
    """Overwrite the stored user completions in a single pass over the event log and compute duration statistics.

    Returns a ``summary`` per server and object, counts of ``unreadable`` events, and the stored ``detail`` rows.
    """
    columns_by_table = {
        "completion_detail": COMPLETION_COLUMNS,
        "unreadable_completions": INVALID_EVENT_COLUMNS,
    }
    target_table_expr = f"""CASE WHEN {completions.IS_USER_WORKLOAD} THEN 'completion_detail'
                        WHEN NOT {IS_ACCEPTED} THEN 'unreadable_completions' END"""
    parsed_df = completions.parse_completions(
        fleet.event_log, keep=f"{target_table_expr} IS NOT NULL"
    )
    with Store(fleet.spark, target).load() as txn:
        txn.overwrite_each(columns_by_table, parsed_df, target_table_expr)
    detail_df, invalid_df = map(txn.read, columns_by_table)
    return {
        "summary": completions.compute_duration_stats(detail_df),
        "unreadable": count_invalid_events(invalid_df),
        "detail": detail_df,
    }


def duration_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Compute duration statistics per server and called object."""
    return run_duration_report(
        Telemetry.open(spark, source), target or new_scratch_path(spark, "durations")
    )["summary"]


def completion_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return valid call, batch and statement completion events as typed rows."""
    return _load_completions(spark, source).selectExpr(*COMPLETION_COLUMNS)


def user_completions(spark: SparkSession, source: Source) -> DataFrame:
    """Return completions with a measurable duration from user sessions in user databases."""
    return completions.get_user_workload(
        Telemetry.open(spark, source).event_log
    ).selectExpr(*COMPLETION_COLUMNS)


def duration_percentiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute median and tail duration percentiles per server and called object."""
    return completions.duration_percentiles(
        completions.get_user_workload(Telemetry.open(spark, source).event_log)
    )


def frequent_queries(spark: SparkSession, source: Source, top: int = 100) -> DataFrame:
    """Return the most frequently executed query patterns across the fleet."""
    return completions.get_top_queries(_load_completions(spark, source), top)


def failed_call_traces(spark: SparkSession, source: Source) -> DataFrame:
    """Return each failed call with its progress before the first error."""
    event_log = Telemetry.open(spark, source).event_log
    return completions.find_failed_calls(
        errors.readable_errors(event_log), completions.get_valid_completions(event_log)
    )


def slow_call_detection(
    spark: SparkSession, source: Source, since: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the duration of each recent call and flag calls that took more than ten times the prediction."""
    return flag_slow_calls(_load_completions(spark, source), to_utc(since))


def execution_stats_report(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the cost per execution of each cached query, procedure, trigger and function."""
    fleet = Telemetry.open(spark, source)
    return plan_cache.compute_execution_stats(fleet.plan_cache, fleet.db_catalog)


def plan_regressions(spark: SparkSession, source: Source) -> DataFrame:
    """Find statements whose latest plan is slower than an earlier one, and recommend a plan to force."""
    return plan_cache.find_plan_regressions(Telemetry.open(spark, source).plan_cache)


def plan_cache_triage(
    spark: SparkSession, source: Source, top: int = 100, cost: str = "elapsed"
) -> DataFrame:
    """Return the fleet's most expensive cached queries, highest cost first, with findings and recommendations."""
    fleet = Telemetry.open(spark, source)
    top_queries = plan_cache.triage_top_queries(
        fleet.plan_cache, fleet.query_plans, fleet.db_catalog, top, cost
    )
    return top_queries.orderBy("rank").limit(top)
