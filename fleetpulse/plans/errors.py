"""Error reports: frequency, origin, time range and affected clients."""

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fleetpulse.cluster import new_scratch_path
from fleetpulse.functions.times import utc_date
from fleetpulse.models.message_templates import count_by_template
from fleetpulse.operators import errors, schema_changes
from fleetpulse.operators.catalog import with_database_name
from fleetpulse.operators.events import (
    IS_ACCEPTED,
    INVALID_EVENT_COLUMNS,
    count_invalid_events,
)
from fleetpulse.sources.store import Store
from fleetpulse.sources.telemetry import Source, Telemetry

DETAIL_COLUMNS = [
    "event_id",
    "server",
    "event_time",
    "error_number",
    "message",
    "database_name",
    "schema_name",
    "object_name",
    "statement",
    "sql_text",
    "app_name",
    "host_name",
    "user_name",
]

ARCHIVE_TABLE = "error_archive"
RETENTION_DAYS = 15


def _get_resolved_errors(telemetry: Telemetry) -> DataFrame:
    return errors.resolve_errors(
        errors.get_system_errors(telemetry.event_log),
        telemetry.plan_cache,
        telemetry.db_catalog,
    )


def run_error_report(telemetry: Telemetry, target: str) -> dict[str, DataFrame]:
    """Write the resolved errors in a single pass over the event log, overwriting the previous run, and summarise them.

    Application errors and invalid events go to separate tables and are left out of the summary. Returns ``summary``
    (most frequent first), ``totals`` (per server), ``unreadable`` (invalid event counts) and the stored ``detail``.
    """
    resolved_errors = errors.resolve_errors(
        errors.parse_errors(telemetry.event_log),
        telemetry.plan_cache,
        telemetry.db_catalog,
    )
    columns_by_table = {
        "error_detail": DETAIL_COLUMNS,
        "application_errors": [
            "event_id",
            "server",
            "event_time",
            "error_number",
            "message",
        ],
        "unreadable_errors": INVALID_EVENT_COLUMNS,
    }
    target_table_expr = f"""CASE WHEN {errors.IS_SYSTEM_ERROR} THEN 'error_detail'
                        WHEN {IS_ACCEPTED} THEN 'application_errors'
                        ELSE 'unreadable_errors' END"""
    with Store(telemetry.spark, target).load() as load:
        load.overwrite_each(columns_by_table, resolved_errors, target_table_expr)
    detail, application_errors, invalid_events = map(load.read, columns_by_table)
    all_errors = detail.unionByName(application_errors, True).unionByName(
        invalid_events, True
    )
    return {
        "summary": errors.summarise_errors(detail).orderBy(
            desc("errors"), *errors.ERROR_GROUP_KEY
        ),
        "totals": errors.error_totals(all_errors),
        "unreadable": count_invalid_events(invalid_events),
        "detail": detail,
    }


def error_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Return error counts by object and statement, most frequent first."""
    return run_error_report(
        Telemetry.open(spark, source), target or new_scratch_path(spark, "errors")
    )["summary"]


def archive_errors(
    telemetry: Telemetry,
    target: str,
    run_date: date,
    first_day: date | None = None,
    keep_days: int = RETENTION_DAYS,
) -> DataFrame:
    """Write daily error summaries from ``first_day`` through ``run_date`` and return the full archive.

    Errors are partitioned by landing date, so a completed day never changes. Each run atomically overwrites the
    partitions in its date range (by default only ``run_date``) and drops those more than ``keep_days`` days before
    ``run_date``.
    """
    first_day = first_day or run_date
    if first_day > run_date or keep_days < 0:
        raise ValueError(
            "first_day must not be after run_date, and keep_days must not be negative"
        )
    retention_cutoff = run_date - timedelta(days=keep_days)
    start_time = datetime.combine(max(first_day, retention_cutoff), time(), UTC)
    end_time = datetime.combine(run_date + timedelta(days=1), time(), UTC)
    detail = _get_resolved_errors(telemetry.between(start_time, end_time)).selectExpr(
        "*", f"{utc_date('landed_at')} AS log_date"
    )
    summaries = errors.summarise_errors(detail, per=["log_date"])
    store = Store(telemetry.spark, target)
    with store.load() as load:
        load.create(ARCHIVE_TABLE, summaries.schema)
        partition_dates = map(date.fromisoformat, load.partitions(ARCHIVE_TABLE))
        stale_partitions = [
            day.isoformat()
            for day in partition_dates
            if day < retention_cutoff or first_day <= day <= run_date
        ]
        load.drop_partitions(ARCHIVE_TABLE, stale_partitions)
        load.append(ARCHIVE_TABLE, summaries, partition_by="log_date")
    return store.read(ARCHIVE_TABLE)


def error_archive(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Update the archive of daily error summaries through the latest landing date and return it."""
    telemetry = Telemetry.open(spark, source)
    start_time, end_time = telemetry.time_span("event_log")
    return archive_errors(
        telemetry,
        target or new_scratch_path(spark, "archive"),
        end_time.date(),
        first_day=start_time.date(),
    )


def error_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return one typed row per valid error event."""
    return errors.readable_errors(Telemetry.open(spark, source).event_log).drop(
        "event_name", "landed_at", "outcome"
    )


def error_detail(spark: SparkSession, source: Source) -> DataFrame:
    """Return each system error with the database, object and statement that caused it."""
    return _get_resolved_errors(Telemetry.open(spark, source)).selectExpr(
        *DETAIL_COLUMNS
    )


def error_noise_filter(spark: SparkSession, source: Source) -> DataFrame:
    """Return error events, excluding informational and application-defined messages."""
    filtered_errors = errors.exclude_ignored_errors(
        Telemetry.open(spark, source).event_log
    )
    return filtered_errors.selectExpr(
        "event_id",
        "server",
        "event_time",
        "error_number",
        "severity",
        "message",
        "app_name",
    )


def error_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the total and valid error counts and their time range for each server."""
    return errors.error_totals(
        errors.parse_errors(Telemetry.open(spark, source).event_log)
    )


def error_reach(spark: SparkSession, source: Source) -> DataFrame:
    """Count the client hosts and calls affected by each error number across the fleet, per day and overall."""
    return errors.error_reach(
        errors.parse_errors(Telemetry.open(spark, source).event_log)
    )


def error_message_templates(spark: SparkSession, source: Source) -> DataFrame:
    """Count errors by error number and learned message template, most frequent first."""
    template_counts = count_by_template(
        errors.readable_errors(Telemetry.open(spark, source).event_log)
    )
    return template_counts.orderBy(desc("errors"), "template", "error_number")


def schema_change_events(spark: SparkSession, source: Source) -> DataFrame:
    """Return one typed row per DDL message, with its audit outcome: accepted, or the reason for rejection."""
    return schema_changes.parse_ddl_messages(Telemetry.open(spark, source).ddl_messages)


def errors_after_ddl(spark: SparkSession, source: Source) -> DataFrame:
    """Count errors in the affected database in the hour before and the hour after each schema change."""
    telemetry = Telemetry.open(spark, source)
    changes = schema_changes.get_timestamped_changes(telemetry.ddl_messages).selectExpr(
        "message_id",
        "server",
        "post_time",
        "event_type",
        "database_name",
        "object_name",
    )
    system_errors = with_database_name(
        errors.get_system_errors(telemetry.event_log), telemetry.db_catalog
    )
    return schema_changes.count_errors_around_changes(changes, system_errors)
