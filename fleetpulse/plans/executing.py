"""Reports on the requests executing at each capture, with server CPU load, log usage and the blocker's statement."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from fleetpulse.cluster import checkpoint, new_scratch_path
from fleetpulse.keys import CAPTURE_KEY, REQUEST_KEY
from fleetpulse.operators import blocking, inventory, requests, ring, transactions
from fleetpulse.operators.catalog import with_agent_job, with_database_name
from fleetpulse.operators.hot_keys import find_hot_groups
from fleetpulse.operators.presentation import sort_captures, spreadsheet_rows
from fleetpulse.operators.statements import resolve_per_distinct_key, with_statement
from fleetpulse.sources.files import read_files, write_files
from fleetpulse.sources.telemetry import Source, Telemetry

REPORT_COLUMNS = [
    *REQUEST_KEY,
    "status",
    "start_time",
    "elapsed_ms",
    "blocking_session_id",
    "wait_type",
    "wait_time",
    "cpu_time",
    "reads",
    "writes",
    "temp_pages",
    "percent_complete",
    "total_pct",
    "server_pct",
    "database_name",
    "log_used_pct",
    "object_name",
    "statement",
    "blocker_statement",
    "host_name",
    "login_name",
    "program_label",
]

FILTER_COLUMNS = {
    "session": "session_id",
    "program": "program_label",
    "login": "login_name",
    "host": "host_name",
    "object": "object_name",
}

# Each sort key has a fixed direction: ascending for names and start time, descending for status and load metrics.
SORT_DIRECTIONS = {
    **dict.fromkeys(("start_time", "database_name", *FILTER_COLUMNS.values()), "asc"),
    **dict.fromkeys(
        (
            "status",
            "elapsed_ms",
            "wait_time",
            "cpu_time",
            "reads",
            "writes",
            "temp_pages",
        ),
        "desc",
    ),
}


@dataclass(frozen=True)
class ExecutingOptions:
    """Options for the executing requests report. Invalid options raise ``ValueError`` before any data is read.

    Attributes:
        filter_name: a key of ``FILTER_COLUMNS``; that column must contain ``filter_value`` (case-insensitive).
        benign_waits: include requests that are idle by design, such as timers and listeners.
        blocking_only: return only blocking or blocked requests.
        sort_by: a key of ``SORT_DIRECTIONS``.
        open_transactions: also return open transactions.
        server_info: also return each server's profile.
    """

    filter_name: str | None = None
    filter_value: str = ""
    benign_waits: bool = False
    blocking_only: bool = False
    sort_by: str = "start_time"
    open_transactions: bool = False
    server_info: bool = False

    def __post_init__(self):
        if self.filter_name is not None and self.filter_name not in FILTER_COLUMNS:
            raise ValueError(
                f"unknown filter {self.filter_name!r}; choose from {', '.join(FILTER_COLUMNS)}"
            )
        if self.filter_value and self.filter_name is None:
            raise ValueError("a filter value needs a filter name")
        if self.sort_by not in SORT_DIRECTIONS:
            raise ValueError(
                f"unknown sort key {self.sort_by!r}; choose from {', '.join(SORT_DIRECTIONS)}"
            )


def _get_executing_requests(
    telemetry: Telemetry, benign_waits: bool = False
) -> DataFrame:
    return requests.get_executing_requests(
        telemetry.requests,
        telemetry.sessions,
        telemetry.tasks,
        telemetry.captures,
        benign_waits,
    )


def _with_database_and_server_state(df: DataFrame, telemetry: Telemetry) -> DataFrame:
    """Add the database name, server CPU load and log usage."""
    latest_cpu = ring.get_latest_cpu_sample(telemetry.ring_records, telemetry.captures)
    return requests.with_server_state(
        with_database_name(df, telemetry.db_catalog), telemetry.captures, latest_cpu
    )


def build_executing_detail(
    telemetry: Telemetry, options: ExecutingOptions = ExecutingOptions()
) -> DataFrame:
    """Return the executing requests that match the filter, sorted within each capture by ``options.sort_by``.

    Narrow columns are assembled first; the request and blocker statement text is added in a single final join.
    """
    df = _get_executing_requests(telemetry, options.benign_waits)
    if options.blocking_only:
        df = blocking.involved_in_blocking(
            df, find_hot_groups(telemetry.requests, CAPTURE_KEY)
        )
    df = with_agent_job(
        _with_database_and_server_state(
            requests.with_blocker_handles(df, telemetry.requests), telemetry
        ),
        telemetry.db_catalog,
    )
    statement_keys = [
        *requests.REQUEST_STATEMENT_KEYS,
        *requests.BLOCKER_STATEMENT_KEYS,
    ]
    narrow_df = checkpoint(
        df.select(
            *(
                column
                for column in df.columns
                if column in (*REPORT_COLUMNS, *statement_keys)
            )
        )
    )
    resolve_statements = partial(
        requests.with_code_of_both,
        plan_cache=telemetry.plan_cache,
        catalog=telemetry.db_catalog,
    )
    df = resolve_per_distinct_key(
        narrow_df, ["server", *statement_keys], resolve_statements, narrow_df
    ).select(*REPORT_COLUMNS, "blocker_object_name")
    if options.filter_value:
        filter_col = expr(f"lower(string({FILTER_COLUMNS[options.filter_name]}))")
        df = df.where(filter_col.contains(str(options.filter_value).lower()))
    sort_order = [
        f"{options.sort_by} {SORT_DIRECTIONS[options.sort_by]}",
        "session_id",
        "request_id",
    ]
    return sort_captures(df, sort_order)


def run_executing_report(
    telemetry: Telemetry, options: ExecutingOptions = ExecutingOptions()
) -> dict[str, DataFrame]:
    """Return the ``requests`` and ``blocking`` sections, plus ``open_transactions`` and ``servers`` if enabled."""
    blocking_requests = blocking.direct_blockers(
        _get_executing_requests(telemetry, options.benign_waits),
        find_hot_groups(telemetry.requests, CAPTURE_KEY),
    )
    sections = {
        "requests": build_executing_detail(telemetry, options),
        "blocking": sort_captures(blocking_requests, ["sort_position"]),
    }
    if options.open_transactions:
        open_transactions = transactions.open_transactions(
            telemetry.captures,
            telemetry.requests,
            telemetry.plan_cache,
            telemetry.db_catalog,
        )
        sections["open_transactions"] = sort_captures(
            open_transactions, ["age_seconds desc", "transaction_id"]
        )
    if options.server_info:
        sections["servers"] = inventory.build_server_profile(telemetry.captures)
    return sections


def executing_requests_report(
    spark: SparkSession, source: Source, options: ExecutingOptions = ExecutingOptions()
) -> DataFrame:
    """Return each executing request with server CPU load, log usage, its statement and its blocker's statement."""
    return build_executing_detail(Telemetry.open(spark, source), options).selectExpr(
        *REPORT_COLUMNS
    )


def direct_blockers(spark: SparkSession, source: Source) -> DataFrame:
    """Return the executing requests that are blocking or blocked, with their direct waiter counts."""
    telemetry = Telemetry.open(spark, source)
    return blocking.direct_blockers(
        _get_executing_requests(telemetry),
        find_hot_groups(telemetry.requests, CAPTURE_KEY),
    )


def requests_spreadsheet_export(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write the executing requests to a new directory as spreadsheet-friendly CSV, then read them back."""
    telemetry = Telemetry.open(spark, source)
    target = target or new_scratch_path(spark, "spreadsheet")
    executing_requests = blocking.with_direct_waiters(
        _get_executing_requests(telemetry),
        find_hot_groups(telemetry.requests, CAPTURE_KEY),
    )
    export_df = spreadsheet_rows(
        with_statement(
            _with_database_and_server_state(executing_requests, telemetry),
            telemetry.plan_cache,
        )
    )
    write_files(export_df, target, "csv")
    return read_files(spark, export_df.schema, target, "csv")
