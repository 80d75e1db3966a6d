"""Worker thread and query memory pressure, and the sessions that consume those resources."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from fleetpulse.functions.facts import REMOTE_ADMIN, running_value
from fleetpulse.functions.text import translate
from fleetpulse.functions.units import KB_PER_MB
from fleetpulse.keys import CAPTURE_KEY, REQUEST_KEY, SESSION_KEY
from fleetpulse.operators.captures import (
    explode_capture_entries,
    select_capture_facts,
    exclude_collector_session,
)
from fleetpulse.operators.hot_keys import find_hot_groups, with_sort_position
from fleetpulse.operators.repeats import drop_repeats
from fleetpulse.operators.requests import ISOLATION_LEVELS
from fleetpulse.operators.statements import REQUEST_OFFSETS
from fleetpulse.operators.waits import longest_wait_per_task

ADMIN_ENDPOINT = "Dedicated Admin Connection"
MIN_USER_SESSION_ID = 50
READ_COMMITTED_SNAPSHOT_LABEL = "Read Committed Snapshot Isolation"


def _sum_over_user_schedulers(field: str) -> str:
    """Build a SQL expression that sums ``field`` over user schedulers, or is null if there are no non-null values."""
    return f"""aggregate(filter(schedulers, s -> s.status = 'VISIBLE ONLINE').{field}, bigint(NULL),
                         (total, value) -> coalesce(total + value, total, value))"""


_THREAD_COLUMNS = [
    "max_workers_count AS total_threads",
    f"{_sum_over_user_schedulers('active_workers_count')} AS used_threads",
    f"max_workers_count - {_sum_over_user_schedulers('active_workers_count')} AS available_threads",
    f"{_sum_over_user_schedulers('runnable_tasks_count')} AS runnable_tasks",
    f"{_sum_over_user_schedulers('work_queue_count')} AS queued_work",
    f"{_sum_over_user_schedulers('current_workers_count')} AS current_workers",
]

# Regular queries get their memory grants from semaphore 0 of the default resource pool (pool 2).
_SEMAPHORE = "get(filter(semaphores, s -> s.pool_id = 2 AND s.semaphore_id = 0), 0)"
_SEMAPHORE_COLUMNS = [
    *(
        f"{_SEMAPHORE}.{metric}_kb / {KB_PER_MB} AS {metric}_mb"
        for metric in ("target", "max_target", "total", "available", "granted", "used")
    ),
    *(
        f"{_SEMAPHORE}.{counter}_count AS {counter}_count"
        for counter in ("grantee", "waiter", "timeout_error", "forced_grant")
    ),
]


def compute_thread_pressure(captures: DataFrame) -> DataFrame:
    """Compute total, used and available worker threads and queued work per capture."""
    return select_capture_facts(captures, *_THREAD_COLUMNS)


def compute_semaphore_pressure(captures: DataFrame) -> DataFrame:
    """Compute query memory sizes and counts of granted, waiting, timed-out and forced grants per capture."""
    return select_capture_facts(captures, *_SEMAPHORE_COLUMNS)


def summarize_pressure(captures: DataFrame, **dfs_to_count: DataFrame) -> DataFrame:
    """Summarize thread and memory pressure per capture, with a row count column for each entry in ``dfs_to_count``."""
    facts = select_capture_facts(
        captures,
        *_THREAD_COLUMNS,
        *_SEMAPHORE_COLUMNS,
        f"{running_value(REMOTE_ADMIN)} = 0 AS remote_admin_off",
    )
    tagged_dfs = [
        df.selectExpr(*CAPTURE_KEY, f"'{name}' AS kind")
        for name, df in dfs_to_count.items()
    ]
    counts = (
        reduce(DataFrame.unionByName, tagged_dfs)
        .groupBy(*CAPTURE_KEY)
        .agg(*(expr(f"count_if(kind = '{name}') AS {name}") for name in dfs_to_count))
    )
    joined = facts.join(counts, CAPTURE_KEY, "left").fillna(0, list(dfs_to_count))
    return joined.selectExpr("* EXCEPT (remote_admin_off)", "remote_admin_off")


def get_open_grants(captures: DataFrame) -> DataFrame:
    """Return the active and pending memory grants in each capture, excluding the collector session."""
    return explode_capture_entries(captures, "grants", "collector_session_id").where(
        "NOT session_id <=> collector_session_id"
    )


def get_memory_grants(captures: DataFrame, tasks: DataFrame) -> DataFrame:
    """Return open memory grants in megabytes and seconds, joined with the longest wait of each grant's session."""
    longest_wait = "min(struct(wait_ms IS NULL, -wait_ms, task_address, wait_type, wait_ms)) AS longest"
    waits = (
        longest_wait_per_task(tasks.where("session_id IS NOT NULL"))
        .groupBy(*SESSION_KEY)
        .agg(expr(longest_wait))
    )
    size_metrics = ("requested", "granted", "ideal", "required", "used", "max_used")
    return (
        get_open_grants(captures)
        .join(waits, SESSION_KEY, "left")
        .selectExpr(
            *REQUEST_KEY,
            "request_time",
            "grant_time",
            *(f"{metric}_kb / {KB_PER_MB} AS {metric}_mb" for metric in size_metrics),
            "wait_order",
            "wait_time_ms / 1000 AS wait_time_s",
            "dop",
            "plan_handle",
            "longest.wait_type",
            "longest.wait_ms / 1000 AS wait_duration_s",
        )
    )


def get_user_requests(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Return deduplicated requests in the user session ID range, excluding the collector session."""
    return exclude_collector_session(
        drop_repeats(
            requests.where(f"session_id >= {MIN_USER_SESSION_ID}"), REQUEST_KEY
        ),
        captures,
    )


def rank_by_cpu(requests: DataFrame, captures: DataFrame) -> DataFrame:
    """Rank each capture's user requests by worker count, then CPU time, and add their effective ``isolation_label``."""
    row_versioning_sessions = (
        captures.selectExpr(*CAPTURE_KEY, "inline(session_transactions)")
        .where("NOT is_snapshot")
        .selectExpr(*SESSION_KEY, "true AS reads_versions")
        .distinct()
    )
    level_col = "transaction_isolation_level"
    level_name = translate(level_col, ISOLATION_LEVELS, "'???'")
    labelled_requests = (
        get_user_requests(requests, captures)
        .join(row_versioning_sessions, SESSION_KEY, "left")
        .selectExpr(
            *REQUEST_KEY,
            *(
                "database_id",
                "status",
                "cpu_time",
                "dop",
                "parallel_worker_count",
                "sql_handle",
                *REQUEST_OFFSETS,
            ),
            f"IF({level_col} = 2 AND reads_versions, '{READ_COMMITTED_SNAPSHOT_LABEL}', {level_name}) AS isolation_label",
        )
    )
    sort_order = [
        desc("parallel_worker_count"),
        desc("cpu_time"),
        "session_id",
        "request_id",
    ]
    return with_sort_position(
        labelled_requests,
        CAPTURE_KEY,
        sort_order,
        find_hot_groups(requests, CAPTURE_KEY),
    )


def find_admin_connection_users(sessions: DataFrame, captures: DataFrame) -> DataFrame:
    """Find non-collector sessions on the dedicated admin connection, which allows only one session at a time."""
    join_keys = [*CAPTURE_KEY, "endpoint_id"]
    admin_endpoints = (
        captures.selectExpr(*CAPTURE_KEY, "collector_session_id", "inline(endpoints)")
        .where(f"name = '{ADMIN_ENDPOINT}'")
        .distinct()
    )
    return (
        sessions.join(admin_endpoints, join_keys)
        .where("session_id != collector_session_id")
        .selectExpr(
            *SESSION_KEY,
            "login_time",
            "host_name",
            "program_name",
            "login_name",
            "status",
            "last_request_start_time",
            "last_request_end_time",
        )
        .transform(drop_repeats, SESSION_KEY)
    )
