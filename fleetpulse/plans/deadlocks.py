"""Deadlock reports: details of the latest deadlocks, and the procedures and tables most often involved."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fleetpulse.cluster import checkpoint, new_scratch_path
from fleetpulse.operators import deadlocks
from fleetpulse.operators.events import count_invalid_events
from fleetpulse.sources.store import Store
from fleetpulse.sources.telemetry import Source, Telemetry

REPORT_COLUMNS = [
    "event_id",
    "process_no",
    "frame_no",
    "server",
    "deadlock_no",
    "event_time",
    "is_victim",
    "spid",
    "program_label",
    "host_name",
    "transaction_name",
    "database_name",
    "object_name",
    "statement",
    "page_lock_object",
    "key_lock_object",
    "key_lock_index",
]


def run_deadlock_report(
    telemetry: Telemetry, target: str, count: int = 50
) -> dict[str, DataFrame]:
    """Write the stack frames of each server's latest ``count`` deadlocks, overwriting the previous run.

    Returns ``frames`` (the stored frames), ``by_object`` (frame counts by object and victim flag, descending) and
    ``unreadable`` (counts of invalid deadlock graphs).
    """
    deadlock_index = checkpoint(deadlocks.build_deadlock_index(telemetry.event_log))
    latest_frames = deadlocks.explode_deadlock_frames(
        deadlocks.get_latest_deadlocks(telemetry.event_log, deadlock_index, count),
        "deadlock_no",
    )
    resolved_frames = deadlocks.resolve_frames(
        latest_frames, telemetry.plan_cache, telemetry.db_catalog
    )
    with Store(telemetry.spark, target).load() as load:
        frames = load.overwrite(
            "deadlock_summary", resolved_frames.selectExpr(*REPORT_COLUMNS)
        )
        invalid_counts = load.overwrite(
            "unreadable_deadlocks", count_invalid_events(deadlock_index)
        )
    by_object = deadlocks.count_deadlocks_by_object(frames).orderBy(
        desc("frames"), "server", "object_name", "is_victim"
    )
    return {"frames": frames, "by_object": by_object, "unreadable": invalid_counts}


def deadlock_report(
    spark: SparkSession, source: Source, target: str | None = None, count: int = 50
) -> DataFrame:
    """Return the stack frames of each server's latest deadlocks, with victims, statements, objects and job names."""
    target = target or new_scratch_path(spark, "deadlocks")
    return run_deadlock_report(Telemetry.open(spark, source), target, count)["frames"]


def latest_deadlocks(spark: SparkSession, source: Source, count: int = 50) -> DataFrame:
    """Return each server's latest deadlocks, one row per deadlock, with process and victim counts."""
    event_log = Telemetry.open(spark, source).event_log
    return deadlocks.get_latest_deadlocks(
        event_log, deadlocks.build_deadlock_index(event_log), count
    ).selectExpr(
        "server",
        "deadlock_no",
        "event_id",
        "event_time",
        *(
            f"coalesce(array_size({column}), 0L) AS {column}"
            for column in ("processes", "victims")
        ),
    )


def deadlock_frames(spark: SparkSession, source: Source) -> DataFrame:
    """Return one typed row per stack frame of every deadlock."""
    return deadlocks.explode_deadlock_frames(
        deadlocks.parse_deadlocks(Telemetry.open(spark, source).event_log)
    )


def deadlock_hotspots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the procedures most often involved in deadlocks across the event log, split by victim flag."""
    telemetry = Telemetry.open(spark, source)
    frames = deadlocks.explode_deadlock_frames(
        deadlocks.parse_deadlocks(telemetry.event_log)
    )
    return deadlocks.count_deadlocks_by_object(
        deadlocks.with_frame_object(frames, telemetry.plan_cache, telemetry.db_catalog)
    )


def deadlock_object_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group tables that deadlock with each other, since their access order must be fixed together."""
    return deadlocks.group_connected_tables(
        deadlocks.parse_deadlocks(Telemetry.open(spark, source).event_log)
    )
