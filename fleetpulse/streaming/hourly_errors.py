"""Incrementally maintain an hourly error summary as event files arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetpulse.cluster import new_scratch_path
from fleetpulse.functions.text import is_in
from fleetpulse.functions.times import HOUR, period_start, utc_date
from fleetpulse.keys import BATCH
from fleetpulse.operators import errors
from fleetpulse.operators.statements import FRAME_OFFSETS
from fleetpulse.sources.files import stream_table, table_glob
from fleetpulse.sources.store import Transaction, Store
from fleetpulse.sources.telemetry import Telemetry
from fleetpulse.streaming.runner import run_stream

COUNTED_TABLE = "counted_errors"
SUMMARY_TABLE = "hourly_errors"

# Maximum number of handles per micro-batch to push down to the plan cache scan. Above this, only the join filters rows.
MAX_PUSHDOWN_HANDLES = 1000

_RAW_ERROR_COLUMNS = [
    *BATCH,
    *FRAME_OFFSETS,
    "event_time",
    "database_id",
    "error_number",
    "message",
    "app_name",
    "host_name",
]
_WINDOW_KEYS = ["window_start"]
_EXAMPLE_COLUMNS = ["statement", "host_name"]
_DAY_PARTITION_EXPR = utc_date("window_start")


def _merge_summaries(summaries: DataFrame) -> DataFrame:
    return errors.merge_summaries(summaries, _WINDOW_KEYS, _EXAMPLE_COLUMNS)


def _prune_plan_cache(errors_df: DataFrame, plan_cache: DataFrame) -> DataFrame:
    """Filter the plan cache to entries the errors could reference, using predicates that push down to the scan."""
    for column in BATCH:
        key_values = [
            value
            for (value,) in errors_df.select(column)
            .dropna()
            .distinct()
            .take(MAX_PUSHDOWN_HANDLES + 1)
        ]
        if len(key_values) <= MAX_PUSHDOWN_HANDLES:
            plan_cache = plan_cache.where(
                is_in(column, key_values) if key_values else "false"
            )
    return plan_cache


def summarise_error_stream(
    events_df: DataFrame,
    fleet: Telemetry,
    target: str,
    every: str | None = None,
    period: int = HOUR,
) -> Store:
    """Update ``hourly_errors`` from an event log stream, looking up statements and names in ``fleet``.

    Errors are deduplicated against ``counted_errors`` and added to their time window, however late they arrive.
    ``period`` is the window length in seconds. Use a separate target for each period.
    """
    if period < 1:
        raise ValueError("the period must be at least one second")

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        errors_df = errors.get_system_errors(batch_df).select(
            "event_id", "landed_at", *_RAW_ERROR_COLUMNS
        )
        new_errors_df = txn.insert_new(
            COUNTED_TABLE, errors_df, ["event_id"], time="landed_at", origin=batch_df
        )
        lookups = fleet.reopened()
        resolved_df = errors.resolve_errors(
            new_errors_df,
            _prune_plan_cache(new_errors_df, lookups.plan_cache),
            lookups.db_catalog,
        )
        windowed_df = resolved_df.selectExpr(
            "*", f"{period_start('event_time', period)} AS window_start"
        )
        txn.merge(
            SUMMARY_TABLE,
            errors.summarise_errors(windowed_df, _WINDOW_KEYS, _EXAMPLE_COLUMNS),
            _merge_summaries,
            _DAY_PARTITION_EXPR,
        )

    return run_stream(
        events_df.where(col("event_name") == errors.ERROR_EVENT),
        SUMMARY_TABLE,
        target,
        process_batch,
        every,
    )


def error_summary_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream a landing folder's event files and return error counts by hour, server, object and message."""
    fleet = Telemetry.open(spark, source)
    target = target or new_scratch_path(spark, "hourly-errors")
    events_df = stream_table(spark, "event_log", table_glob(source, "event_log"))
    return summarise_error_stream(events_df, fleet, target, every).read(SUMMARY_TABLE)
