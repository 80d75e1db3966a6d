"""Ingest the fleet's rolling event files into a validated, deduplicated table and track delivery counts."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from fleetpulse.cluster import new_scratch_path
from fleetpulse.functions.times import utc_date
from fleetpulse.operators.events import IS_ACCEPTED, classify_events
from fleetpulse.operators.hot_keys import find_hot_groups, apply_with_skew_split
from fleetpulse.operators.repeats import drop_repeats
from fleetpulse.sources.files import (
    get_distinct_file_globs,
    read_table,
    stream_paths,
    table_glob,
)
from fleetpulse.sources.store import Transaction, Store
from fleetpulse.streaming.runner import run_stream

EVENTS_TABLE = "event_log"
QUARANTINE_TABLE = "event_quarantine"
DELIVERIES_TABLE = "event_deliveries"

_LINEAGE_COLUMNS = [
    "event_id",
    "server",
    "event_name",
    "file_name",
    "file_offset",
    "landed_at",
]
_DELIVERY_GROUP_KEYS = ["server", "event_name", "outcome"]
_TABLE_COLUMNS = {
    EVENTS_TABLE: [*_LINEAGE_COLUMNS, "event_time", "event_data"],
    QUARANTINE_TABLE: [*_LINEAGE_COLUMNS, "outcome", "event_data"],
}
_DAY_PARTITION_EXPR = utc_date("landed_at")

# Events are repartitioned by day and by ID ranges of this size, so a low-volume day writes one file and a busy day many.
_IDS_PER_BLOCK = 2**16


def _store_events(txn: Transaction, batch_df: DataFrame) -> None:
    """Write new events to the event or quarantine table and record delivery counts.

    Each payload is read, shuffled and validated only once. Delivery counts use only the narrow metadata columns.
    """
    schema_df = classify_events(batch_df)
    for table, columns in _TABLE_COLUMNS.items():
        txn.create(table, schema_df.select(columns).schema)
    hot_keys = find_hot_groups(batch_df, ["event_id"])
    prededuped_df = apply_with_skew_split(
        batch_df, hot_keys, lambda df: df, partial(drop_repeats, keys=["event_id"])
    )
    new_df = _deduplicate_deliveries(
        prededuped_df.drop("source_path"),
        [_read_stored_for_batch(txn, table, batch_df) for table in _TABLE_COLUMNS],
    )
    events_df = classify_events(new_df.selectExpr("*", "event_data AS raw"))
    events_df = events_df.withColumn(
        "event_data", expr(f"IF({IS_ACCEPTED}, event_data, raw)")
    )
    txn.append_each(
        _TABLE_COLUMNS,
        events_df,
        f"IF({IS_ACCEPTED}, '{EVENTS_TABLE}', '{QUARANTINE_TABLE}')",
        _DAY_PARTITION_EXPR,
    )

    rejected_df = _read_stored_for_batch(txn, QUARANTINE_TABLE, batch_df).select(
        "event_id", "outcome"
    )
    deliveries_df = (
        batch_df.join(rejected_df, "event_id", "left")
        .fillna("accepted", ["outcome"])
        .groupBy(
            "source_path",
            expr(f"{_DAY_PARTITION_EXPR} AS landing_date"),
            *_DELIVERY_GROUP_KEYS,
            "file_name",
        )
        .agg(expr("count(*) AS deliveries"))
    )
    landing_dates_df = batch_df.selectExpr(f"{_DAY_PARTITION_EXPR} AS landing_date")
    txn.insert_new(
        DELIVERIES_TABLE,
        deliveries_df,
        ["source_path"],
        "landing_date",
        origin=landing_dates_df,
    )


def _read_stored_for_batch(
    txn: Transaction, table: str, batch_df: DataFrame
) -> DataFrame:
    return (
        txn.read_around(table, batch_df, _DAY_PARTITION_EXPR, "landed_at")
        if txn.partitions(table)
        else txn.read(table)
    )


def _deduplicate_deliveries(
    deliveries_df: DataFrame, stored_dfs: list[DataFrame]
) -> DataFrame:
    """Return one row per event that is not already in ``stored_dfs``.

    The deduplication shuffle also clusters events by day for the write.
    """
    stored_key_dfs = (
        df.selectExpr("event_id", "landed_at", "true AS is_stored") for df in stored_dfs
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        stored_key_dfs,
        deliveries_df,
    )
    row_number_expr = "row_number() OVER (PARTITION BY day, block, event_id ORDER BY is_stored DESC) AS copy"
    return (
        combined_df.selectExpr(
            "*",
            f"{_DAY_PARTITION_EXPR} AS day",
            f"event_id div {_IDS_PER_BLOCK} AS block",
        )
        .repartition("day", "block")
        .selectExpr("*", row_number_expr)
        .where("copy = 1 AND is_stored IS NULL")
        .select(deliveries_df.columns)
    )


def ingest_event_files(
    spark: SparkSession,
    pattern: str,
    target: str,
    event_name: str | None = None,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
    every: str | None = None,
) -> Store:
    """Incrementally ingest the files matching ``pattern``, optionally filtering by ``event_name``.

    Valid events are stored once in ``event_log``. Invalid events go to ``event_quarantine`` with their rejection
    reason and raw payload. ``event_deliveries`` holds per-file delivery counts, including duplicates. Use a separate
    target for each ``event_name`` filter.
    """

    def process_batch(txn: Transaction, files_df: DataFrame) -> None:
        events_df = read_table(
            txn.spark, "event_log", get_distinct_file_globs(files_df), file_format
        )
        events_df = events_df.selectExpr("*", "_metadata.file_path AS source_path")
        _store_events(
            txn,
            (
                events_df
                if event_name is None
                else events_df.where(col("event_name") == event_name)
            ),
        )

    return run_stream(
        stream_paths(spark, pattern, files_per_batch),
        EVENTS_TABLE,
        target,
        process_batch,
        every,
    )


def summarize_ingestion(store: Store) -> DataFrame:
    """Count the stored events, deliveries and files by server, event name and outcome."""
    snapshot = store.current()
    event_counts_df = (
        snapshot.read(EVENTS_TABLE)
        .selectExpr("*", "'accepted' AS outcome")
        .unionByName(snapshot.read(QUARANTINE_TABLE), allowMissingColumns=True)
        .groupBy(*_DELIVERY_GROUP_KEYS)
        .agg(
            expr("count(*) AS events"),
            expr("min(event_time) AS first_time"),
            expr("max(event_time) AS last_time"),
        )
    )
    delivery_counts_df = (
        snapshot.read(DELIVERIES_TABLE)
        .groupBy(*_DELIVERY_GROUP_KEYS)
        .agg(
            expr("sum(deliveries) AS deliveries"),
            expr("count(DISTINCT file_name) AS files"),
        )
    )
    return event_counts_df.join(delivery_counts_df, _DELIVERY_GROUP_KEYS).selectExpr(
        *_DELIVERY_GROUP_KEYS,
        "events",
        "deliveries",
        "files",
        "first_time",
        "last_time",
    )


def event_log_ingest(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Ingest a landing folder's event files and return accepted and quarantined event counts by outcome."""
    target = target or new_scratch_path(spark, "events")
    return summarize_ingestion(
        ingest_event_files(spark, table_glob(source, "event_log"), target)
    )
