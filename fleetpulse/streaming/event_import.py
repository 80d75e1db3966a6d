"""Ingest raw XML event files from server tracing into an event log that reports can read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id
from pyspark.sql.types import StructType

from fleetpulse.functions.times import utc_date
from fleetpulse.sources.files import (
    get_distinct_file_globs,
    read_event_xml,
    stream_paths,
)
from fleetpulse.sources.store import Transaction, Store
from fleetpulse.streaming.runner import run_stream

LOG_TABLE = "event_log"
FILES_TABLE = "imported_files"


def _files(events_df: DataFrame) -> DataFrame:
    return events_df.groupBy("file_name").agg(
        expr("count(*) AS events"), expr("max(event_id) AS last_event_id")
    )


def _append_events_with_ids(load: Transaction, batch: DataFrame) -> None:
    load.create(
        FILES_TABLE,
        StructType.fromDDL("file_name STRING, events BIGINT, last_event_id BIGINT"),
    )
    imported_files_df = load.read(FILES_TABLE)
    (last_id,) = imported_files_df.selectExpr("coalesce(max(last_event_id), 0)").first()
    new_file_globs = get_distinct_file_globs(
        batch.join(imported_files_df, expr("path = file_name"), "left_anti")
    )
    # Assign IDs directly on the file scan so that they are deterministic across task retries.
    event_id = (monotonically_increasing_id() + last_id + 1).alias("event_id")
    events_df = read_event_xml(load.spark, new_file_globs).select(event_id, "*")
    # All events in a file share a landing date, so the scan is already clustered by date and needs no shuffle.
    appended_df = load.append(
        LOG_TABLE, events_df, utc_date("landed_at"), rebalance=False
    )
    load.append(FILES_TABLE, _files(appended_df))


def import_event_xml(
    spark: SparkSession, pattern: str, target: str, every: str | None = None
) -> Store:
    """Append events from new XML files matching ``pattern`` to ``event_log``, including malformed events.

    Each file must be complete when it appears, in a directory named after its server. The events have no natural
    key, so each gets a surrogate ID and identical events are not deduplicated. ``imported_files`` tracks processed
    files so that each is imported only once.
    """
    return run_stream(
        stream_paths(spark, pattern), LOG_TABLE, target, _append_events_with_ids, every
    )
