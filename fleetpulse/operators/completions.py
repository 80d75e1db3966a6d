"""Duration, execution count and failure analysis for completed calls, batches and statements."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from fleetpulse.cluster import checkpoint
from fleetpulse.functions.text import to_integer
from fleetpulse.operators.catalog import LAST_SYSTEM_DATABASE_ID
from fleetpulse.operators.events import (
    IS_ACCEPTED,
    ACTIVITY_COLUMNS,
    ACTIVITY_FIELD,
    extract_event_fields,
)

COMPLETION_EVENTS = (
    "rpc_completed",
    "sp_statement_completed",
    "sql_batch_completed",
    "sql_statement_completed",
)

IS_USER_WORKLOAD = f"{IS_ACCEPTED} AND database_id > {LAST_SYSTEM_DATABASE_ID} AND duration > 0 AND is_user"

# Accuracy for percentile_approx. The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def parse_completions(event_log: DataFrame, keep: str = "true") -> DataFrame:
    """Return one typed row per completion event matching ``keep``. CPU time and duration are in microseconds."""
    fields = [
        "cpu_time",
        "duration",
        "logical_reads",
        "object_name",
        "statement",
        "batch_text",
        "server_principal_name",
        "database_id",
        "database_name",
        "client_hostname",
        "is_system",
        "query_hash",
        ACTIVITY_FIELD,
    ]
    columns = [
        *(
            f"{to_integer(field)} AS {field}"
            for field in ("cpu_time", "duration", "logical_reads", "database_id")
        ),
        "object_name",
        "coalesce(statement, batch_text) AS statement",
        "server_principal_name AS principal_name",
        "database_name",
        "client_hostname AS host_name",
        "coalesce(is_system, 'false') = 'false' AS is_user",
        "is_system <=> 'true' AS is_system",
        "query_hash",
        *ACTIVITY_COLUMNS,
    ]
    return extract_event_fields(
        event_log, COMPLETION_EVENTS, fields, columns, keep=keep
    )


def get_valid_completions(event_log: DataFrame) -> DataFrame:
    """Return parsed completions with well-formed XML and a valid timestamp."""
    return parse_completions(event_log, IS_ACCEPTED)


def get_user_workload(event_log: DataFrame) -> DataFrame:
    """Return valid completions with a positive duration from user sessions in user databases."""
    return parse_completions(event_log, IS_USER_WORKLOAD)


def compute_duration_stats(completions: DataFrame) -> DataFrame:
    """Compute the execution count, time range and min, max and mean duration per server and object."""
    return completions.groupBy("server", "object_name").agg(
        expr("count(*) AS executions"),
        expr("min(event_time) AS first_time"),
        expr("max(event_time) AS last_time"),
        expr("min(duration) AS min_duration_us"),
        expr("max(duration) AS max_duration_us"),
        expr(
            "sum(CAST(duration AS DECIMAL(19, 0))) div nullif(count(duration), 0) AS avg_duration_us"
        ),
    )


def duration_percentiles(
    completions: DataFrame, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Compute approximate p50, p95 and p99 durations per server and object, using mergeable sketches."""
    return (
        completions.groupBy("server", "object_name")
        .agg(
            expr("count(*) AS executions"),
            expr(
                f"percentile_approx(duration, array(0.5, 0.95, 0.99), {accuracy}) AS found"
            ),
        )
        .selectExpr(
            "* EXCEPT (found)",
            "found[0] AS p50_us",
            "found[1] AS p95_us",
            "found[2] AS p99_us",
        )
    )


def get_top_queries(completions: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the ``top_n`` query hashes by exact execution count, excluding the placeholder hash 0."""
    return (
        completions.where("query_hash != '0'")
        .groupBy("query_hash")
        .agg(expr("count(*) AS executions"))
        .orderBy(desc("executions"), "query_hash")
        .limit(top_n)
    )


def find_failed_calls(errors: DataFrame, completions: DataFrame) -> DataFrame:
    """Return one row per failed call, with its first error and a summary of the completions before it.

    Events are matched to calls by activity id. Calls are aggregated rather than sorted, so a job that logs
    millions of statements under one id does not overload a single task.
    """
    call_key = ["server", "activity_guid"]
    has_activity_id = "activity_guid IS NOT NULL AND activity_sequence IS NOT NULL"
    sort_key = "struct(activity_sequence, event_id)"
    failures = checkpoint(
        errors.where(has_activity_id)
        .groupBy(*call_key)
        .agg(
            expr("count(*) AS errors"),
            expr(
                f"min(struct({sort_key} AS place, error_number, message)) AS first_error"
            ),
            expr("min(event_time) AS first_error_time"),
            expr("max(event_time) AS last_error_time"),
        )
        .selectExpr("*", "first_error.place AS failed_at")
    )
    # Group by the first error (failed_at) instead of the join key. Spark only splits a skewed join partition if
    # the next step does not rely on the join's partitioning.
    completion_stats = (
        completions.where(has_activity_id)
        .join(failures.selectExpr(*call_key, "failed_at"), call_key)
        .groupBy("failed_at")
        .agg(
            expr("count(*) AS completed"),
            expr(f"count_if({sort_key} < failed_at) AS completed_before"),
            expr(
                f"max_by(statement, {sort_key}) FILTER (WHERE {sort_key} < failed_at) AS last_good_statement"
            ),
            expr("min(event_time) AS first_completion_time"),
            expr("max(event_time) AS last_completion_time"),
        )
    )
    return failures.join(completion_stats, "failed_at", "left").selectExpr(
        *call_key,
        "errors + coalesce(completed, 0) AS events",
        "errors",
        "first_error.error_number AS first_error_number",
        "first_error.message AS first_error_message",
        "coalesce(completed_before, 0) AS completed_before",
        "last_good_statement",
        "least(first_error_time, first_completion_time) AS start_time",
        "greatest(last_error_time, last_completion_time) AS end_time",
    )
