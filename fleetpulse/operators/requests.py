"""Enrich running requests with their statement, plan, outer command, execution history and blocking sessions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetpulse.functions.facts import lookup, only
from fleetpulse.functions.text import is_in, sanitize_control_chars, translate
from fleetpulse.functions.times import elapsed_ms, millis_between, add_millis
from fleetpulse.functions.units import pages_to_mb, safe_int_divide, total
from fleetpulse.keys import CAPTURE_KEY, REQUEST_KEY, SESSION_KEY, TASK_KEY
from fleetpulse.operators.captures import (
    select_capture_facts,
    with_capture_facts,
    exclude_collector_session,
)
from fleetpulse.operators.catalog import with_object_name
from fleetpulse.operators.hot_keys import look_up
from fleetpulse.operators.repeats import drop_repeats
from fleetpulse.operators.statements import (
    BATCH_PLAN,
    STATEMENT_PLAN_KEYS,
    REQUEST_OFFSETS,
    STATEMENT_PLAN,
    cached_entry_sql,
    resolve_per_distinct_key,
    with_batch_columns,
    with_statement,
)
from fleetpulse.operators.usage import task_totals
from fleetpulse.operators.waits import longest_wait_per_task

# Lookup keys for the statement of a request and of its blocker.
REQUEST_STATEMENT_KEYS = ["sql_handle", *REQUEST_OFFSETS]
BLOCKER_STATEMENT_KEYS = [f"blocker_{column}" for column in REQUEST_STATEMENT_KEYS]

EXECUTING_STATES = ("running", "runnable", "suspended", "rollback")

# Wait types of requests that are idle by design, such as timers and listeners.
BENIGN_WAITS = (
    "WAITFOR",
    "SP_SERVER_DIAGNOSTICS_SLEEP",
    "TRACEWRITE",
    "BROKER_RECEIVE_WAITFOR",
)

# Sentinel blocker ids that do not refer to a session.
PSEUDO_BLOCKERS = {-2: "orphaned_distributed", -3: "deferred_recovery", -4: "unknown"}

ISOLATION_LEVELS = {
    0: "Unspecified",
    1: "Read Uncommitted",
    2: "Read Committed",
    3: "Repeatable Read",
    4: "Serializable",
    5: "Snapshot",
}


def get_running_statements(requests: DataFrame, plan_cache: DataFrame) -> DataFrame:
    """Return the statement that each request is running."""
    return with_statement(drop_repeats(requests, REQUEST_KEY), plan_cache).selectExpr(
        *REQUEST_KEY, "statement", "is_fallback"
    )


def with_cache_entries(keys_df: DataFrame, plan_cache: DataFrame) -> DataFrame:
    """Add both cached plans, ``execution_count`` and ``avg_elapsed_ms`` to distinct ``STATEMENT_PLAN_KEYS`` rows.

    Plan cache arrays that are not used downstream are pruned and never read.
    """
    stats_expr = only(
        "stats",
        "kind",
        "plan_handle",
        *REQUEST_OFFSETS,
        "execution_count",
        "total_elapsed_time",
    )
    return (
        with_batch_columns(
            keys_df,
            plan_cache,
            "plans",
            f"filter({stats_expr}, entry -> entry.kind = 'query') AS query_stats",
        )
        .selectExpr("*", f"{cached_entry_sql('query_stats')} AS history")
        .selectExpr(
            "* EXCEPT (plans, query_stats, history)",
            f"{STATEMENT_PLAN} AS cached_statement_plan",
            f"{BATCH_PLAN} AS cached_batch_plan",
            "history.execution_count",
            f"{safe_int_divide('history.total_elapsed_time', 'history.execution_count')} div 1000 AS avg_elapsed_ms",
        )
    )


def with_plans(requests: DataFrame) -> DataFrame:
    """Add ``statement_plan``, ``batch_plan`` and ``plan_source`` to requests already joined to their cache entries.

    Both plan columns use the live plan if it still matches the request's statement, and otherwise the cached plans.
    """
    is_current = " AND ".join(
        f"live_plan.{field} = {field}" for field in ("plan_handle", *REQUEST_OFFSETS)
    )
    live_plan = f"IF({is_current}, live_plan.query_plan, NULL)"
    return requests.selectExpr(
        "*",
        f"coalesce({live_plan}, cached_statement_plan) AS statement_plan",
        f"coalesce({live_plan}, cached_batch_plan) AS batch_plan",
        f"nvl2({live_plan}, 'live', nvl2(cached_statement_plan, 'cached', NULL)) AS plan_source",
    )


def _with_request_cache_entries(
    requests: DataFrame, plan_cache: DataFrame
) -> DataFrame:
    deduped_df = drop_repeats(requests, REQUEST_KEY)
    return resolve_per_distinct_key(
        deduped_df,
        STATEMENT_PLAN_KEYS,
        lambda keys_df: with_cache_entries(keys_df, plan_cache),
        requests,
    )


def request_plans(requests: DataFrame, plan_cache: DataFrame) -> DataFrame:
    """Return the live or cached plans for each request."""
    plans_df = with_plans(_with_request_cache_entries(requests, plan_cache))
    return plans_df.selectExpr(
        *REQUEST_KEY, "plan_source", "statement_plan", "batch_plan"
    )


def with_outer_command(df: DataFrame, start_time_col: str = "start_time") -> DataFrame:
    """Add ``outer_command`` from the session's ``input_buffer`` if its start time matches ``start_time_col``."""
    command = sanitize_control_chars(
        f"IF(input_buffer.start_time = {start_time_col}, input_buffer.event_info, NULL)"
    )
    return df.selectExpr("*", f"{command} AS outer_command")


def get_outer_commands(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Return the command the client sent for each request, or null if the session has since started another."""
    input_buffers = drop_repeats(sessions, SESSION_KEY).selectExpr(
        *SESSION_KEY, "input_buffer"
    )
    joined_df = drop_repeats(requests, REQUEST_KEY).join(
        input_buffers, SESSION_KEY, "left"
    )
    return with_outer_command(joined_df).selectExpr(
        *REQUEST_KEY, "start_time", "outer_command"
    )


def compare_elapsed_to_average(requests: DataFrame, plan_cache: DataFrame) -> DataFrame:
    """Compare each request's elapsed time with the average of previous executions."""
    return (
        _with_request_cache_entries(requests, plan_cache)
        .selectExpr(
            *REQUEST_KEY,
            f"{elapsed_ms('start_time')} AS elapsed_ms",
            "execution_count",
            "avg_elapsed_ms",
        )
        .selectExpr("*", "elapsed_ms - avg_elapsed_ms AS excess_ms")
    )


def get_executing_requests(
    requests: DataFrame,
    sessions: DataFrame,
    tasks: DataFrame,
    captures: DataFrame,
    include_benign_waits: bool = False,
) -> DataFrame:
    """Return executing requests that have a session and a task, with login, elapsed time and tempdb pages.

    ``blocking_session_id`` is 0 for a request that is not blocked. The collector's own requests are excluded.
    """
    executing_df = requests.where(is_in("status", EXECUTING_STATES))
    if not include_benign_waits:
        executing_df = executing_df.where(
            f"wait_type IS NULL OR NOT {is_in('wait_type', BENIGN_WAITS)}"
        )
    logins = drop_repeats(sessions, SESSION_KEY).selectExpr(
        *SESSION_KEY, "host_name", "login_name", "program_name"
    )
    return (
        drop_repeats(executing_df, REQUEST_KEY)
        .join(
            task_totals(tasks).selectExpr(
                *REQUEST_KEY, "tempdb_allocations AS temp_pages"
            ),
            REQUEST_KEY,
        )
        .join(exclude_collector_session(logins, captures), SESSION_KEY)
        .selectExpr(
            "* EXCEPT (blocking_session_id, live_plan, settings)",
            "coalesce(blocking_session_id, 0) AS blocking_session_id",
            f"{elapsed_ms('start_time')} AS elapsed_ms",
        )
    )


def with_server_state(df: DataFrame, captures: DataFrame, cpu: DataFrame) -> DataFrame:
    """Join ``cpu`` (one row per capture) and add ``log_used_pct``, the transaction log usage of ``database_name``."""
    log_counters = (
        "filter(counters, counter -> counter.counter_name = 'Percent Log Used') AS logs"
    )
    server_state = select_capture_facts(captures, log_counters).join(
        cpu, CAPTURE_KEY, "left"
    )
    log_used = lookup("logs", "instance_name", "database_name", "cntr_value")
    return look_up(df, server_state, CAPTURE_KEY).selectExpr(
        "* EXCEPT (logs)", f"{log_used} AS log_used_pct"
    )


def with_workload_group(df: DataFrame, captures: DataFrame) -> DataFrame:
    """Add ``workload_group``, the name of each row's ``group_id`` at capture time."""
    groups = f"{only('workload_groups', 'group_id', 'name')} AS groups"
    group_name = lookup("groups", "group_id", "group_id", "name")
    return with_capture_facts(df, captures, groups).selectExpr(
        "* EXCEPT (groups)", f"{group_name} AS workload_group"
    )


def with_statement_and_object_name(
    requests: DataFrame, plan_cache: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add ``statement`` and ``object_name``, the ``schema.name`` of the procedure that contains it."""
    statements_df = with_statement(
        requests, plan_cache, also=["database_id", "object_id"]
    )
    enriched_df = with_object_name(statements_df, catalog)
    return enriched_df.selectExpr(
        *requests.columns,
        "statement",
        "schema_name || '.' || object_name AS object_name",
    )


def _get_blocking_sessions(requests: DataFrame) -> DataFrame:
    """Return the distinct sessions that block at least one request."""
    blocked_requests = requests.where("blocking_session_id != 0")
    return blocked_requests.selectExpr(
        *CAPTURE_KEY, "blocking_session_id AS session_id"
    ).distinct()


def _get_first_request_per_session(requests: DataFrame) -> DataFrame:
    """Return the id, handle and offsets of the request with the lowest id in each session."""
    first_request = expr(
        f"min(struct(request_id, sql_handle, {', '.join(REQUEST_OFFSETS)})) AS first"
    )
    return (
        requests.groupBy(*SESSION_KEY)
        .agg(first_request)
        .selectExpr(*SESSION_KEY, "first.*")
    )


def with_blocker_handles(df: DataFrame, requests: DataFrame) -> DataFrame:
    """Add ``BLOCKER_STATEMENT_KEYS``: the handle and offsets of the blocking session's first request."""
    blocker_requests = _get_first_request_per_session(requests).join(
        _get_blocking_sessions(requests), SESSION_KEY, "left_semi"
    )
    join_keys = [*CAPTURE_KEY, "blocking_session_id"]
    return look_up(
        df,
        blocker_requests.select(*SESSION_KEY, *REQUEST_STATEMENT_KEYS).toDF(
            *join_keys, *BLOCKER_STATEMENT_KEYS
        ),
        join_keys,
    )


def with_code_of_both(
    pairs: DataFrame, plan_cache: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add ``statement`` and ``object_name`` for each request and, prefixed with ``blocker_``, for its blocker."""
    request_cols = [*REQUEST_STATEMENT_KEYS, "statement", "object_name"]
    blocker_cols = [*BLOCKER_STATEMENT_KEYS, "blocker_statement", "blocker_object_name"]
    rename_map = dict(zip(request_cols + blocker_cols, blocker_cols + request_cols))

    def swap_columns(df: DataFrame) -> DataFrame:
        return df.toDF(*(rename_map.get(column, column) for column in df.columns))

    return with_statement_and_object_name(
        swap_columns(
            with_statement_and_object_name(swap_columns(pairs), plan_cache, catalog)
        ),
        plan_cache,
        catalog,
    )


def build_request_diagnostics(
    requests: DataFrame, sessions: DataFrame, tasks: DataFrame, captures: DataFrame
) -> DataFrame:
    """Return user requests with their ETA, isolation level, memory grant, net tempdb usage and ``group_id``."""
    net_pages = {
        kind: f"{total(f'{kind}_alloc')} - {total(f'{kind}_dealloc')}"
        for kind in ("user", "internal")
    }
    task_net_pages = (
        tasks.where("session_id IS NOT NULL")
        .transform(drop_repeats, TASK_KEY)
        .groupBy(*SESSION_KEY)
        .agg(
            *(
                expr(f"sum({pages}) AS {kind}_pages")
                for kind, pages in net_pages.items()
            )
        )
    )
    net_mb = {
        kind: pages_to_mb(f"{pages} + coalesce({kind}_pages, 0)")
        for kind, pages in net_pages.items()
    }
    user_sessions = (
        exclude_collector_session(
            drop_repeats(sessions.where("is_user_process"), SESSION_KEY), captures
        )
        .join(task_net_pages, SESSION_KEY, "left")
        .selectExpr(
            *SESSION_KEY,
            "group_id",
            *(f"{size} AS {kind}_temp_mb" for kind, size in net_mb.items()),
        )
    )
    grant_fields = (
        "requested_kb",
        "granted_kb",
        "wait_time_ms",
        "request_time",
        "grant_time",
    )
    grants = (
        captures.selectExpr(
            *CAPTURE_KEY,
            f"inline({only('grants', 'session_id', 'request_id', *grant_fields)})",
        )
        .groupBy(*REQUEST_KEY)
        .agg(
            expr("max(requested_kb) AS requested_kb"),
            expr("max(granted_kb) AS granted_kb"),
            expr(
                f"max(coalesce(wait_time_ms, {millis_between('request_time', 'grant_time')})) AS grant_wait_ms"
            ),
        )
    )
    level_col = "transaction_isolation_level"
    level_name = translate(
        level_col,
        {code: name.replace(" ", "") for code, name in ISOLATION_LEVELS.items()},
        "'UNKNOWN'",
    )
    return (
        drop_repeats(requests, REQUEST_KEY)
        .join(grants, REQUEST_KEY, "left")
        .join(user_sessions, SESSION_KEY)
        .selectExpr(
            "*",
            f"{pages_to_mb('logical_reads')} AS logical_reads_mb",
            f"{add_millis('captured_at', 'estimated_completion_time')} AS eta",
            f"{level_col} || '-' || {level_name} AS isolation_label",
        )
    )


def build_waiter_blocker_pairs(
    sessions: DataFrame,
    requests: DataFrame,
    tasks: DataFrame,
    captures: DataFrame,
    plan_cache: DataFrame,
) -> DataFrame:
    """Return every task of the user sessions involved in blocking, joined to its blocking session.

    An idle session reports its most recent batch, which is usually the one that left a transaction open.
    """

    def with_current_statement(df: DataFrame) -> DataFrame:
        handle = expr("nvl2(request_id, sql_handle, most_recent_sql_handle)")
        return with_statement(df.withColumn("sql_handle", handle), plan_cache)

    logins = drop_repeats(sessions, SESSION_KEY).selectExpr(
        *SESSION_KEY,
        "is_user_process",
        "last_request_start_time",
        "most_recent_sql_handle",
        "host_name",
        "login_name",
        "transaction_isolation_level AS isolation_level",
    )
    blocking_sessions = _get_blocking_sessions(requests)
    running_requests = drop_repeats(requests, REQUEST_KEY).selectExpr(
        *REQUEST_KEY,
        "sql_handle",
        *REQUEST_OFFSETS,
        "nullif(blocking_session_id, 0) AS blocker_session_id",
    )
    waits = longest_wait_per_task(tasks.where("request_id IS NOT NULL"), keep_idle=True)
    involved_tasks = (
        exclude_collector_session(logins.where("is_user_process"), captures)
        .join(
            blocking_sessions.selectExpr("*", "true AS is_blocking"),
            SESSION_KEY,
            "left",
        )
        .join(running_requests, SESSION_KEY, "left")
        .where("is_blocking OR blocker_session_id IS NOT NULL")
        .join(waits, REQUEST_KEY, "left")
    )
    detail_cols = ("statement", "host_name", "login_name", "isolation_level")
    blockers = with_current_statement(
        logins.join(blocking_sessions, SESSION_KEY, "left_semi").join(
            _get_first_request_per_session(requests), SESSION_KEY, "left"
        )
    ).selectExpr(
        *CAPTURE_KEY,
        *(f"{column} AS blocker_{column}" for column in ("session_id", *detail_cols)),
    )
    return with_current_statement(
        look_up(involved_tasks, blockers, [*CAPTURE_KEY, "blocker_session_id"])
    ).selectExpr(
        *REQUEST_KEY,
        "task_address",
        "blocker_session_id IS NULL AS is_head_blocker",
        "wait_type",
        f"coalesce(wait_ms, {millis_between('last_request_start_time', 'captured_at')}) AS wait_ms",
        "resource_description",
        *detail_cols,
        "blocker_session_id",
        f"{translate('blocker_session_id', PSEUDO_BLOCKERS)} AS blocker_note",
        *(f"blocker_{column}" for column in detail_cols),
    )
