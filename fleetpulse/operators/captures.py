"""Helpers for querying capture records, shared by most snapshot operators."""

from pyspark.sql import DataFrame

from fleetpulse.keys import CAPTURE_KEY, SESSION_KEY
from fleetpulse.operators.hot_keys import look_up
from fleetpulse.operators.repeats import drop_repeats
from fleetpulse.operators.timeline import last_before


def select_capture_facts(captures: DataFrame, *columns: str) -> DataFrame:
    """Return one row per capture with the given SQL expressions.

    The expressions are evaluated before deduplication, so the large arrays they read are never shuffled.
    """
    return drop_repeats(captures.selectExpr(*CAPTURE_KEY, *columns), CAPTURE_KEY)


def with_capture_facts(
    rows: DataFrame, captures: DataFrame, *columns: str, how: str = "left"
) -> DataFrame:
    """Join each row to its capture record and add the given SQL expressions, evaluated on that record."""
    return look_up(rows, select_capture_facts(captures, *columns), CAPTURE_KEY, how)


def explode_capture_entries(
    captures: DataFrame, array_expr: str, *columns: str
) -> DataFrame:
    """Explode each capture's ``array_expr`` into one row per struct, alongside the capture's ``columns``."""
    capture_arrays = select_capture_facts(
        captures.where(f"array_size({array_expr}) > 0"),
        f"{array_expr} AS _entries",
        *columns,
    )
    return capture_arrays.selectExpr("* EXCEPT (_entries)", "inline(_entries)")


def get_collector_sessions(captures: DataFrame) -> DataFrame:
    """Return the collector's session for each capture. The result may contain duplicates."""
    return captures.selectExpr(*CAPTURE_KEY, "collector_session_id AS session_id")


def exclude_collector_session(rows: DataFrame, captures: DataFrame) -> DataFrame:
    """Filter out the collector's own session. Rows with no matching capture record are kept."""
    return rows.join(get_collector_sessions(captures), SESSION_KEY, "left_anti")


def get_latest_full_captures(captures: DataFrame) -> DataFrame:
    """Return each server's latest capture that includes the inventory views. Each task shuffles only its latest per server."""
    recency_rank = (
        "row_number() OVER (PARTITION BY server ORDER BY captured_at DESC) AS _age"
    )
    return (
        captures.where("is_full")
        .selectExpr("*", recency_rank)
        .where("_age = 1")
        .drop("_age")
    )


def get_previous_captures(captures: DataFrame) -> DataFrame:
    """Return ``previous_at`` for each capture that follows the server's previous one with no gap in ``capture_seq``."""
    capture_sequence = select_capture_facts(captures, "capture_seq").selectExpr(
        "*", "struct(captured_at, capture_seq) AS tick"
    )
    return (
        last_before(capture_sequence, ["server"], ["captured_at"], "tick", "previous")
        .where("previous.capture_seq = capture_seq - 1")
        .selectExpr(*CAPTURE_KEY, "previous.captured_at AS previous_at")
    )
