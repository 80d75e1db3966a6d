"""Ingest view snapshots from any server version into one history table per view."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetpulse.functions.times import utc_date
from fleetpulse.keys import CAPTURE_KEY, REQUEST_KEY, SESSION_KEY, TASK_KEY
from fleetpulse.operators.repeats import drop_repeats
from fleetpulse.sources.files import read_table
from fleetpulse.sources.schemas import VIEW_SCHEMAS
from fleetpulse.sources.store import Store, anti_join_null_safe, get_partition_names

# Deduplication keys per view. Other views are deduplicated on all columns, except for locks: identical rows
# represent separate locks, so that view is loaded a whole capture at a time.
VIEW_KEYS = {"sessions": SESSION_KEY, "requests": REQUEST_KEY, "tasks": TASK_KEY}
COUNTED_VIEW = "lock_requests"

CAPTURE_DATE = utc_date("captured_at")


def quarantine_table_name(view: str) -> str:
    """Return the name of the quarantine table for rows of ``view`` with no matching capture record."""
    return f"{view}_quarantine"


def ingest_snapshots(
    view: str,
    paths: str | Sequence[str],
    captures: DataFrame,
    target: str,
    file_format: str = "parquet",
) -> Store:
    """Merge snapshot files for ``view`` into the table of the same name at ``target``.

    Columns missing from a server's version are null. Rows with no match in ``captures`` are quarantined, and a later
    load for the same date releases them if the capture record has arrived. Both tables are updated atomically and the
    load is idempotent, so replayed files, late files and retries after an interruption create no duplicates.
    """
    if view not in VIEW_SCHEMAS:
        raise ValueError(
            f"unknown view {view!r}; choose from {', '.join(VIEW_SCHEMAS)}"
        )
    incoming_df = read_table(captures.sparkSession, view, paths, file_format)
    keys = (
        CAPTURE_KEY
        if view == COUNTED_VIEW
        else VIEW_KEYS.get(view, incoming_df.columns)
    )
    store = Store(captures.sparkSession, target)
    quarantine_table = quarantine_table_name(view)

    def filter_by_capture(df: DataFrame, how: str) -> DataFrame:
        filtered_df = df.join(captures.selectExpr(*CAPTURE_KEY), CAPTURE_KEY, how)
        return filtered_df if view == COUNTED_VIEW else drop_repeats(filtered_df, keys)

    with store.load() as txn:
        txn.create(quarantine_table, incoming_df.schema)
        pending_df = incoming_df
        if txn.partitions(quarantine_table):
            date_partitions = get_partition_names(incoming_df, CAPTURE_DATE)
            quarantined_df = txn.read(quarantine_table, date_partitions)
            pending_df = incoming_df.unionByName(
                anti_join_null_safe(quarantined_df, incoming_df, keys)
            )
            txn.drop_partitions(quarantine_table, date_partitions)
        txn.insert_new(
            view,
            filter_by_capture(pending_df, "left_semi"),
            keys,
            time="captured_at",
            origin=pending_df,
        )
        txn.append(
            quarantine_table, filter_by_capture(pending_df, "left_anti"), CAPTURE_DATE
        )
    return store


def count_request_history(store: Store) -> DataFrame:
    """Summarize stored and quarantined request rows per server and capture date."""
    stored_df = store.read("requests").selectExpr(
        *CAPTURE_KEY, "captured_at AS stored_at", "dop", "cpu_time"
    )
    return (
        stored_df.unionByName(
            store.read(quarantine_table_name("requests")).selectExpr(*CAPTURE_KEY),
            allowMissingColumns=True,
        )
        .groupBy("server", expr(f"{CAPTURE_DATE} AS capture_date"))
        .agg(
            expr("count(stored_at) AS stored_rows"),
            expr("count_if(stored_at IS NULL) AS quarantined_rows"),
            expr("count(DISTINCT stored_at) AS stored_captures"),
            expr("count(dop) AS rows_with_dop"),
            expr("coalesce(sum(cpu_time), 0) AS cpu_time"),
        )
    )
