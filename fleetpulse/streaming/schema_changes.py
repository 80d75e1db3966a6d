"""Maintain an audit log of schema changes and a table of each object's latest state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from fleetpulse.cluster import cached, new_scratch_path
from fleetpulse.operators import schema_changes
from fleetpulse.operators.events import IS_ACCEPTED
from fleetpulse.sources.files import stream_table, table_glob
from fleetpulse.sources.store import Transaction, Store
from fleetpulse.sources.telemetry import Telemetry
from fleetpulse.streaming.logins import read_logins_before_changes, ingest_logins
from fleetpulse.streaming.runner import run_stream

AUDIT_TABLE = "ddl_audit"
QUARANTINE_TABLE = "ddl_quarantine"
CHANGES_TABLE = "object_changes"
STATE_TABLE = "object_state"

AUDIT_COLUMNS = [
    "message_id",
    "server",
    "post_time",
    "event_type",
    "login_name",
    "database_name",
    "schema_name",
    "object_name",
    "object_type",
    "spid",
    "host_name",
]

_RAW_COLUMNS = ["landed_at", "message_body"]


def audit_schema_changes(
    messages_df: DataFrame, fleet: Telemetry, target: str, every: str | None = None
) -> Store:
    """Append each accepted DDL message in the stream to ``ddl_audit`` exactly once, along with its raw XML.

    Host names are looked up in the sessions of ``fleet``. Malformed and incomplete messages go to ``ddl_quarantine``;
    null bodies and unaudited event types are skipped.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        ingest_logins(txn, fleet.reopened().sessions)
        with cached(schema_changes.parse_ddl_messages(batch_df)) as parsed_df:
            accepted_df = parsed_df.where(IS_ACCEPTED)
            audit_df = schema_changes.with_host(
                accepted_df, read_logins_before_changes(txn, accepted_df)
            )
            rejected_df = parsed_df.where("outcome IN ('malformed', 'incomplete')")
            for table, df in (
                (AUDIT_TABLE, audit_df.selectExpr(*AUDIT_COLUMNS, *_RAW_COLUMNS)),
                (
                    QUARANTINE_TABLE,
                    rejected_df.selectExpr(
                        "message_id", "server", "outcome", *_RAW_COLUMNS
                    ),
                ),
            ):
                txn.insert_new(
                    table, df, ["message_id"], time="landed_at", origin=parsed_df
                )

    return run_stream(messages_df, AUDIT_TABLE, target, process_batch, every)


def read_audit(store: Store) -> DataFrame:
    """Read the audit table, ordered from newest to oldest change."""
    return store.read(AUDIT_TABLE).orderBy(desc("post_time"), desc("message_id"))


def ddl_audit_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream DDL messages and return the login, object, time and host of each change, newest first."""
    messages_df = stream_table(
        spark, "ddl_messages", table_glob(source, "ddl_messages")
    )
    target = target or new_scratch_path(spark, "audit")
    store = audit_schema_changes(
        messages_df, Telemetry.open(spark, source), target, every
    )
    return read_audit(store).selectExpr(*AUDIT_COLUMNS)


def merge_object_states(messages_df: DataFrame, target: str) -> DataFrame:
    """Upsert a batch of DDL messages into ``object_state`` and return that table.

    ``object_changes`` tracks the messages already merged, so replaying a batch is a no-op. The state table has one
    row per object in the fleet, regardless of history length, and is rewritten in full.
    """
    store = Store(messages_df.sparkSession, target)
    changes_df = schema_changes.get_timestamped_changes(messages_df).drop(
        "message_body", "outcome"
    )
    with store.load() as txn:
        new_changes_df = txn.insert_new(
            CHANGES_TABLE,
            changes_df,
            ["message_id"],
            time="landed_at",
            origin=messages_df,
        )
        txn.merge(
            STATE_TABLE,
            schema_changes.to_object_states(new_changes_df),
            schema_changes.combine_states,
        )
    return store.read(STATE_TABLE).drop("last_message_id")


def ddl_object_state(
    spark: SparkSession, source: str, target: str | None = None, loads: int = 2
) -> DataFrame:
    """Return the latest state of each changed object, merging messages in ``loads`` batches in arrival order."""
    target = target or new_scratch_path(spark, "objects")
    for batch in Telemetry.open(spark, source).split("ddl_messages", loads):
        states_df = merge_object_states(batch.ddl_messages, target)
    return states_df
