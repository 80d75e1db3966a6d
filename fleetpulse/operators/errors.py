"""Parse error events, resolve their statement and object, and summarise them."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetpulse.functions.text import extract_group, handle, to_integer, is_in
from fleetpulse.functions.times import utc_date
from fleetpulse.operators.catalog import with_database_name, with_object_name
from fleetpulse.operators.events import (
    IS_ACCEPTED,
    ACTIVITY_COLUMNS,
    ACTIVITY_FIELD,
    extract_event_fields,
)
from fleetpulse.operators.statements import FRAME_OFFSETS, with_statement

ERROR_EVENT = "error_reported"

# Application-raised errors use numbers at or above this value.
FIRST_APPLICATION_ERROR = 50000

# Matches valid errors raised by the server itself. Errors with a null number are treated as system errors.
IS_SYSTEM_ERROR = f"{IS_ACCEPTED} AND (error_number IS NULL OR error_number < {FIRST_APPLICATION_ERROR})"

# Error numbers of informational messages, such as a database context change or a completed backup.
IGNORED_ERROR_NUMBERS = (
    951,
    2528,
    3014,
    3211,
    4035,
    5701,
    5703,
    8153,
    9104,
    14205,
    14213,
    14214,
    14215,
    14216,
    14549,
    14558,
    14559,
    14560,
    14561,
    14562,
    14563,
    14564,
    14565,
    14566,
    14567,
    14568,
    14569,
    14570,
    14635,
    14638,
    18265,
    22803,
)

# The grouping key for error summaries, and the columns for which a summary includes example values.
ERROR_GROUP_KEY = [
    "server",
    "database_name",
    "object_name",
    "error_number",
    "message",
    "app_name",
]
EXAMPLE_COLUMNS = ("statement", "sql_text", "host_name", "user_name")

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_BITS = 14


def _innermost_frame_attribute(attribute: str) -> str:
    return extract_group(
        "tsql_stack",
        rf'\A\s*<frames[^>]*>\s*<frame(?: [^ =>]+="[^"]*")*? {attribute}="([^"]*)',
    )


def parse_errors(event_log: DataFrame, keep: str = "true") -> DataFrame:
    """Return one typed row per error event matching ``keep``, with the innermost stack frame's handle and offsets."""
    fields = [
        "error_number",
        "severity",
        "message",
        "category",
        "destination",
        "database_id",
        "username",
        "client_app_name",
        "client_hostname",
        "sql_text",
        "tsql_stack",
        ACTIVITY_FIELD,
    ]
    columns = [
        f"{to_integer('error_number')} AS error_number",
        f"{to_integer('severity')} AS severity",
        "message",
        f"{to_integer('category')} AS category",
        "category_text",
        "destination",
        "destination_text",
        f"{to_integer('database_id')} AS database_id",
        "username AS user_name",
        "client_app_name AS app_name",
        "client_hostname AS host_name",
        "sql_text",
        *ACTIVITY_COLUMNS,
        f"{handle(_innermost_frame_attribute('handle'))} AS sql_handle",
        f"{to_integer(_innermost_frame_attribute('offsetStart'))} AS offset_start",
        f"{to_integer(_innermost_frame_attribute('offsetEnd'))} AS offset_end",
    ]
    return extract_event_fields(
        event_log,
        [ERROR_EVENT],
        fields,
        columns,
        texts=["category", "destination"],
        keep=keep,
    )


def readable_errors(event_log: DataFrame) -> DataFrame:
    """Return parsed errors with well-formed XML and a valid timestamp."""
    return parse_errors(event_log, IS_ACCEPTED)


def get_system_errors(event_log: DataFrame) -> DataFrame:
    """Return valid errors raised by the server rather than by an application."""
    return parse_errors(event_log, IS_SYSTEM_ERROR)


def exclude_ignored_errors(
    event_log: DataFrame, ignored_numbers: Iterable[int] = IGNORED_ERROR_NUMBERS
) -> DataFrame:
    """Return valid errors, excluding ``ignored_numbers`` and application-defined errors. Ad hoc errors are kept."""
    condition = f"{IS_ACCEPTED} AND error_number <= {FIRST_APPLICATION_ERROR}"
    ignored = list(ignored_numbers)
    return parse_errors(
        event_log,
        (
            f"{condition} AND NOT {is_in('error_number', ignored)}"
            if ignored
            else condition
        ),
    )


def resolve_errors(
    errors: DataFrame, plan_cache: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add each error's ``statement``, ``database_name``, ``schema_name`` and ``object_name``.

    The object is looked up in the database where the error occurred, not the database of the cached batch.
    """
    with_statements = with_statement(
        errors, plan_cache, FRAME_OFFSETS, also=["object_id"]
    )
    return with_object_name(with_database_name(with_statements, catalog), catalog)


def summarise_errors(
    resolved_errors: DataFrame,
    per: Sequence[str] = (),
    example_columns: Sequence[str] = EXAMPLE_COLUMNS,
) -> DataFrame:
    """Count resolved errors by ``per`` and ``ERROR_GROUP_KEY``, with the min and max of each example column."""
    row_summaries = resolved_errors.selectExpr(
        *per,
        *ERROR_GROUP_KEY,
        "1L AS errors",
        "event_time AS first_time",
        "event_time AS last_time",
        *(
            f"{column} AS {agg}_{column}"
            for column in example_columns
            for agg in ("min", "max")
        ),
    )
    return merge_summaries(row_summaries, per, example_columns)


def merge_summaries(
    summaries: DataFrame,
    per: Sequence[str] = (),
    example_columns: Sequence[str] = EXAMPLE_COLUMNS,
) -> DataFrame:
    """Merge summaries of disjoint sets of errors, for example to roll up daily summaries into a monthly one."""
    return summaries.groupBy(*per, *ERROR_GROUP_KEY).agg(
        expr("sum(errors) AS errors"),
        expr("min(first_time) AS first_time"),
        expr("max(last_time) AS last_time"),
        *(
            expr(f"{agg}({agg}_{column}) AS {agg}_{column}")
            for column in example_columns
            for agg in ("min", "max")
        ),
    )


def error_totals(errors: DataFrame) -> DataFrame:
    """Count captured and valid errors per server, with the time range of the valid ones."""
    return errors.groupBy("server").agg(
        expr("count(*) AS captured_errors"),
        expr("count(event_time) AS readable_errors"),
        expr("min(event_time) AS first_time"),
        expr("max(event_time) AS last_time"),
    )


def error_reach(errors: DataFrame) -> DataFrame:
    """Count events and approximate distinct hosts and calls per error number, by day and overall (null date).

    The overall row merges the daily HyperLogLog sketches, so the events are aggregated only once.
    """
    daily_sketches = (
        errors.where(f"{IS_ACCEPTED} AND error_number IS NOT NULL")
        .groupBy("error_number", expr(f"{utc_date('event_time')} AS day"))
        .agg(
            expr("count(*) AS errors"),
            expr(f"hll_sketch_agg(host_name, {SKETCH_BITS}) AS hosts"),
            expr(f"hll_sketch_agg(activity_guid, {SKETCH_BITS}) AS calls"),
        )
    )
    return (
        daily_sketches.selectExpr("*", "explode(array(day, NULL)) AS event_date")
        .groupBy("error_number", "event_date")
        .agg(
            expr("sum(errors) AS errors"),
            expr("hll_sketch_estimate(hll_union_agg(hosts)) AS hosts"),
            expr("hll_sketch_estimate(hll_union_agg(calls)) AS calls"),
        )
    )
