"""Process DDL event notifications into audit records, per-object state and error counts around each change."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetpulse.cluster import checkpoint
from fleetpulse.functions.text import to_integer, null_if_blank, is_in
from fleetpulse.functions.times import HOUR, parse_iso_timestamp
from fleetpulse.operators.events import IS_ACCEPTED
from fleetpulse.operators.repeats import drop_repeats
from fleetpulse.operators.timeline import asof_join
from fleetpulse.operators.xml import parse_xml

# The audit covers every combination of these actions and object types.
AUDITED_ACTIONS = ("CREATE", "ALTER", "DROP")
AUDITED_OBJECT_TYPES = ("FUNCTION", "INDEX", "PROCEDURE", "TABLE", "TRIGGER", "VIEW")
AUDITED_EVENT_TYPES = tuple(
    f"{action}_{object_type}"
    for action in AUDITED_ACTIONS
    for object_type in AUDITED_OBJECT_TYPES
)

# XML elements required for a valid audit record, keyed by output column.
REQUIRED_ELEMENTS = {
    "event_type": "EventType",
    "login_name": "LoginName",
    "database_name": "DatabaseName",
    "schema_name": "SchemaName",
    "object_name": "ObjectName",
    "object_type": "ObjectType",
}

OBJECT_KEYS = ["server", "database_name", "schema_name", "object_name", "object_type"]


def parse_ddl_messages(messages: DataFrame) -> DataFrame:
    """Parse and deduplicate DDL messages into one typed row each, with a validation ``outcome``.

    The outcome is ``accepted``; ``skipped`` for a null body or an unaudited event type; ``malformed``; or
    ``incomplete`` if a required element is missing or blank.
    """
    schema = ", ".join(
        f"{element} STRING"
        for element in (*REQUIRED_ELEMENTS.values(), "PostTime", "SPID")
    )
    is_incomplete = " OR ".join(f"{column} IS NULL" for column in REQUIRED_ELEMENTS)
    return (
        parse_xml(messages, "message_body", "EVENT_INSTANCE", schema)
        .selectExpr(
            "*",
            f"{parse_iso_timestamp('document.PostTime')} AS post_time",
            *(
                f"{null_if_blank(f'document.{element}')} AS {column}"
                for column, element in REQUIRED_ELEMENTS.items()
            ),
            f"{to_integer('document.SPID')} AS spid",
        )
        .selectExpr(
            "* EXCEPT (document, is_well_formed)",
            f"""CASE WHEN message_body IS NULL OR NOT {is_in("event_type", AUDITED_EVENT_TYPES)} THEN 'skipped'
                     WHEN NOT is_well_formed THEN 'malformed'
                     WHEN {is_incomplete} THEN 'incomplete'
                     ELSE 'accepted' END AS outcome""",
        )
        .transform(drop_repeats, ["message_id"])
    )


def get_timestamped_changes(messages: DataFrame) -> DataFrame:
    """Return the accepted DDL events that have a ``post_time``."""
    return parse_ddl_messages(messages).where(
        f"{IS_ACCEPTED} AND post_time IS NOT NULL"
    )


def with_host(changes: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add the ``host_name`` that each change was made from.

    Session ids are reused, so this takes the last login before the change and uses the host from its latest capture.
    """
    logins = sessions.groupBy("server", expr("session_id AS spid"), "login_time").agg(
        expr("max_by(host_name, captured_at) AS host_name")
    )
    join_keys = ["server", "spid"]
    matching_logins = logins.join(changes.select(*join_keys), join_keys, "left_semi")
    return asof_join(
        changes, matching_logins, join_keys, time="post_time", since="login_time"
    )


def to_object_states(changes: DataFrame) -> DataFrame:
    """Convert each change to an object state that reflects only that change. Names are lowercased."""
    return changes.selectExpr(
        "server",
        *(
            f"lower({column}) AS {column}"
            for column in ("database_name", "schema_name", "object_name")
        ),
        "object_type",
        "1L AS changes",
        "post_time AS first_change",
        "post_time AS last_change",
        "event_type AS last_event_type",
        "login_name AS last_login",
        "startswith(event_type, 'DROP_') AS is_dropped",
        "message_id AS last_message_id",
    )


def combine_states(states: DataFrame) -> DataFrame:
    """Merge states into one row per object, keeping the latest change regardless of processing order."""
    latest_cols = [
        "last_change",
        "last_message_id",
        "last_event_type",
        "last_login",
        "is_dropped",
    ]
    return (
        states.groupBy(*OBJECT_KEYS)
        .agg(
            expr("sum(changes) AS changes"),
            expr("min(first_change) AS first_change"),
            expr(f"max(struct({', '.join(latest_cols)})) AS latest"),
        )
        .selectExpr(
            *(
                f"latest.{column}" if column in latest_cols else column
                for column in states.columns
            )
        )
    )


def count_errors_around_changes(
    changes: DataFrame, errors: DataFrame, window_seconds: int = HOUR
) -> DataFrame:
    """Count the errors in each change's database in the ``window_seconds`` before it and starting at it.

    Adds ``errors_before``, ``errors_after`` and ``new_error_numbers``, the count of error numbers seen only after.

    A range join would pair every change with every nearby error. Instead, time is bucketed into periods of the
    window length. Each window then spans the end of one period and the start of the next, up to the same offset,
    so a change needs only three lookups into per-period running totals.
    """
    database_keys = ["server", "database_name"]
    window_micros = window_seconds * 1_000_000

    def period_and_offset_sql(micros: str) -> list[str]:
        return [
            f"({micros} - pmod({micros}, {window_micros})) div {window_micros} AS period",
            f"pmod({micros}, {window_micros}) AS offset",
        ]

    error_counts = checkpoint(
        errors.where("database_name IS NOT NULL")
        .groupBy(*database_keys, "error_number", expr("unix_micros(event_time) AS at"))
        .agg(expr("count(*) AS errors"))
        .selectExpr("*", *period_and_offset_sql("at"))
    )

    # An error number is new for changes in (opens, at]: it occurs within the window after the change, and its previous
    # occurrence is more than one window before the change. Only its first occurrence in a period can qualify.
    error_number_window = (
        f"OVER (PARTITION BY {', '.join(database_keys)}, error_number ORDER BY period)"
    )
    new_error_deltas = (
        error_counts.where("error_number IS NOT NULL")
        .groupBy(*database_keys, "error_number", "period")
        .agg(expr("min(at) AS at"), expr("max(at) AS last_at"))
        .selectExpr(
            *database_keys,
            "period",
            "at",
            f"greatest(at - {window_micros}, lag(last_at) {error_number_window} + {window_micros}) AS opens",
        )
        .where("opens < at")
        .selectExpr(
            *database_keys,
            "at",
            "opens",
            "explode(array(period - 1, period)) AS period",
        )
        .selectExpr(
            *database_keys,
            "period",
            f"stack(2, opens - period * {window_micros}, 1, at - period * {window_micros}, -1) AS (offset, new)",
        )
    )

    change_lookups = (
        changes.selectExpr(
            *database_keys,
            "struct(*) AS change",
            *period_and_offset_sql("unix_micros(post_time)"),
        )
        .selectExpr("*", "explode(array(-1, 0, 1)) AS shift")
        .withColumn("period", expr("period + shift"))
    )
    timeline = change_lookups
    for deltas_df in (
        error_counts.select(*database_keys, "period", "offset", "errors"),
        new_error_deltas,
    ):
        timeline = timeline.unionByName(deltas_df, allowMissingColumns=True)

    period_window = f"PARTITION BY {', '.join(database_keys)}, period ORDER BY offset RANGE BETWEEN UNBOUNDED PRECEDING AND"
    return (
        timeline.selectExpr(
            "change",
            "shift",
            f"coalesce(sum(errors) OVER ({period_window} UNBOUNDED FOLLOWING), 0) AS total",
            f"coalesce(sum(errors) OVER ({period_window} 1 PRECEDING), 0) AS earlier",
            f"coalesce(sum(new) OVER ({period_window} 1 PRECEDING), 0) AS new",
        )
        .where("shift IS NOT NULL")
        .groupBy("change")
        .agg(
            expr(
                "sum(CASE shift WHEN -1 THEN total - earlier WHEN 0 THEN earlier END) AS errors_before"
            ),
            expr(
                "sum(CASE shift WHEN 0 THEN total - earlier WHEN 1 THEN earlier END) AS errors_after"
            ),
            expr("sum(CASE shift WHEN 0 THEN new END) AS new_error_numbers"),
        )
        .select("change.*", "errors_before", "errors_after", "new_error_numbers")
    )
