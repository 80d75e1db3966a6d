"""Test the request and transaction reports against manually computed results."""

from fleetpulse.plans import contention, pressure, requests, workload
from tests import rows
from tests.rows import NOON, STARTED, at, entries
from tests.support import collect_by_key, values

STATEMENT_FIELDS = {
    "sql_handle": "0a",
    "plan_handle": "p",
    "statement_start_offset": 20,
    "statement_end_offset": 34,
}
STATEMENT_KEY_COLUMNS = "plan_handle statement_start_offset statement_end_offset"
BATCH = rows.make_sql_batch(
    "0a",
    "SELECT 1; SELECT 2;",
    object_id=-11,
    plans=entries(
        f"{STATEMENT_KEY_COLUMNS} query_plan",
        ("p", 0, -1, "whole"),
        ("p", 20, 34, "part"),
        ("q", 0, -1, "other"),
    ),
    stats=entries(
        f"kind {STATEMENT_KEY_COLUMNS} database_id execution_count total_elapsed_time",
        ("procedure", "p", 20, 34, 5, 2, 7),
        ("query", "p", 20, 34, 5, 3, 119_999_999),
        ("query", "q", 20, 34, 6, 0, 5),
        ("function", "gone", 0, -1, 32767, None, 5),
    ),
)


def test_log_usage_is_attributed_to_lowest_request_id_and_lists_latest_database_first(
    spark, fleet_of
):
    capture = rows.make_capture(
        active_transactions=entries(
            "transaction_id transaction_begin_time",
            (1, NOON),
            (2, STARTED),
            (3, at(milliseconds=1)),
            (4, NOON),
            (5, NOON),
        ),
        session_transactions=entries(
            "session_id transaction_id", (60, 1), (60, 2), (60, 3), (52, 5)
        ),
        database_transactions=entries(
            "transaction_id database_id begin_time log_record_count log_bytes_used",
            (1, 5, at(seconds=-1), 2, 1000),
            (2, 5, at(seconds=-9), 3, 1100),
            (1, 7, at(seconds=-5), None, 1023),
            (1, 6, None, 1, 1024),
            (1, 32767, NOON, 9, 9999),
            (3, 5, NOON, 9, 9999),
            (4, 5, NOON, 9, 9999),
            (5, 5, None, 4, None),
        ),
    )
    running_requests = [
        rows.request(51, request_id=1, transaction_id=1),
        *(rows.request(52, request_id=n) for n in (3, 2)),
    ]
    fleet = fleet_of(
        captures=[capture] * 2,
        requests=running_requests * 2,
        db_catalog=[rows.SHOP_DATABASE],
    )
    assert sorted(
        row[2:] for row in values(requests.transaction_log_usage(spark, fleet))
    ) == [
        (52, 2, None, "shop: 4 (0 kB)", 4, 0),
        (
            60,
            0,
            at(seconds=-5),
            "(null): 0 (0 kB),shop: 5 (2 kB),(null): 1 (1 kB)",
            6,
            3,
        ),
    ]


def test_open_transactions_includes_only_active_user_transactions_with_running_requests(
    spark, fleet_of
):
    begin_time = at(milliseconds=-1)
    capture = rows.make_capture(
        active_transactions=entries(
            "transaction_id transaction_state name",
            (1, 2, "pay"),
            (2, 3),
            (3, 2),
            (4, 2),
        ),
        session_transactions=entries(
            "session_id transaction_id is_user_transaction",
            (51, 1, True),
            (51, 2, True),
            (51, 3, False),
            (60, 4, True),
        ),
        database_transactions=entries(
            "transaction_id database_id begin_time",
            (1, 9),
            *((n, 5, begin_time) for n in range(5)),
        ),
    )
    running_requests = [
        rows.request(51, **STATEMENT_FIELDS),
        rows.request(51, request_id=1),
    ]
    fleet = fleet_of(
        captures=[capture] * 2,
        requests=running_requests * 2,
        plan_cache=[BATCH],
        db_catalog=[rows.SHOP_DATABASE],
    )
    assert sorted(
        row[3:] for row in values(requests.open_transactions(spark, fleet))
    ) == [
        (0, 1, 5, "pay", "shop", begin_time, 1, BATCH["text"]),
        (1, 1, 5, "pay", "shop", begin_time, 1, None),
    ]


def test_diagnostics_report_uses_max_memory_grant_and_net_tempdb_usage(spark, fleet_of):
    capture = rows.make_capture(
        workload_groups=entries("group_id name", (2, "default")),
        grants=entries(
            "session_id request_id requested_kb granted_kb wait_time_ms request_time grant_time",
            (51, 0, 900, None, 40, STARTED, NOON),
            (51, 0, 100, 80, None, at(milliseconds=-70), NOON),
        ),
    )
    fleet = fleet_of(
        captures=[capture],
        sessions=[
            rows.session(51, user_alloc=100, internal_dealloc=255),
            rows.session(52, group_id=7),
            rows.session(53, is_user_process=False),
            rows.session(99),
        ],
        requests=[
            rows.request(
                51,
                logical_reads=255,
                estimated_completion_time=1500,
                **STATEMENT_FIELDS,
            ),
            rows.request(
                52,
                transaction_isolation_level=9,
                total_elapsed_time=30_001,
                database_id=6,
            ),
            *map(rows.request, (53, 54, 99)),
        ],
        tasks=[
            rows.make_task("a", user_alloc=100),
            rows.make_task("b", request_id=1, user_alloc=60, user_dealloc=4),
        ]
        * 2,
        plan_cache=[BATCH],
        db_catalog=[rows.SHOP_DATABASE],
    )
    report_df = requests.request_diagnostics_report(spark, fleet)
    assert values(
        report_df,
        "session_id",
        "database_name",
        "logical_reads_mb",
        "eta",
        *report_df.columns[-9:],
    ) == [
        (52, None, 0, NOON, "9-UNKNOWN", None, None, None, 0, 0, None, None, None),
        (
            51,
            "shop",
            1,
            at(seconds=1.5),
            "2-ReadCommitted",
            900,
            80,
            70,
            2,
            -1,
            "default",
            "SELECT 2",
            "whole",
        ),
    ]


def test_live_plan_is_used_only_for_matching_statement(spark, fleet_of):
    def make_live_plan_fields(start_offset: int, query_plan: str | None) -> dict:
        return STATEMENT_FIELDS | {
            "live_plan": entries(
                f"{STATEMENT_KEY_COLUMNS} query_plan",
                ("p", start_offset, 34, query_plan),
            )[0]
        }

    request_fields = [
        make_live_plan_fields(20, "now"),
        make_live_plan_fields(0, "stale"),
        make_live_plan_fields(20, None),
        STATEMENT_FIELDS | {"statement_end_offset": None},
        {},
    ]
    fleet = fleet_of(
        requests=[rows.request(n, **fields) for n, fields in enumerate(request_fields)]
        * 2,
        plan_cache=[BATCH],
    )
    assert collect_by_key(
        requests.request_plans(spark, fleet),
        "session_id",
        "plan_source",
        "statement_plan",
        "batch_plan",
    ) == {
        0: ("live", "now", "now"),
        1: ("cached", "part", "whole"),
        2: ("cached", "part", "whole"),
        3: (None, None, "whole"),
        4: (None, None, None),
    }


def test_elapsed_time_is_compared_to_average_of_same_query_and_plan(spark, fleet_of):
    running_requests = [
        rows.request(51, **STATEMENT_FIELDS),
        rows.request(
            52, start_time=at(seconds=1), **STATEMENT_FIELDS | {"plan_handle": "q"}
        ),
        rows.request(53, **STATEMENT_FIELDS | {"plan_handle": None}),
    ]
    report_df = requests.request_vs_average(
        spark, fleet_of(requests=running_requests * 2, plan_cache=[BATCH])
    )
    assert collect_by_key(report_df, "session_id", *report_df.columns[-4:]) == {
        51: (30_000, 3, 39_999, -9_999),
        52: (0, 0, None, None),
        53: (30_000, None, None, None),
    }


def test_execution_stats_resolve_object_names_only_for_stored_modules_outside_resource_database(
    spark, fleet_of
):
    report_df = workload.execution_stats_report(
        spark, fleet_of(plan_cache=[BATCH], db_catalog=[rows.SHOP_DATABASE])
    )
    assert set(
        values(
            report_df,
            "kind",
            "database_name",
            "object_name",
            "avg_elapsed_time",
            "query_plan",
        )
    ) == {
        ("procedure", "shop", "place_order", 3, "whole"),
        ("query", "shop", None, 39_999_999, "whole"),
        ("query", None, None, None, "other"),
        ("function", "ResourceDB", None, None, None),
    }


def test_outer_command_requires_matching_request_start_time(spark, fleet_of):
    sessions = [
        rows.session(
            session_id,
            input_buffer={"start_time": start_time, "event_info": " EXEC\0 a\x01\t"},
        )
        for session_id, start_time in ((51, STARTED), (52, at(seconds=-29.999)))
    ]
    fleet = fleet_of(sessions=sessions * 2, requests=[*map(rows.request, (51, 52, 53))])
    assert collect_by_key(
        requests.outer_commands(spark, fleet), "session_id", "outer_command"
    ) == {
        51: " EXEC a?\t",
        52: None,
        53: None,
    }


def test_tempdb_usage_clamps_only_the_total_at_zero(spark, fleet_of):
    fleet = fleet_of(
        sessions=[
            rows.session(n, user_alloc=5, internal_alloc=2, internal_dealloc=9)
            for n in (51, 60)
        ]
        * 2,
        requests=[rows.request(51), rows.request(51, request_id=1)] * 2,
        tasks=[
            rows.make_task("a", user_alloc=10),
            rows.make_task("b", internal_alloc=1, internal_dealloc=7),
        ]
        * 2,
    )
    assert sorted(row[2:] for row in values(requests.tempdb_usage(spark, fleet))) == [
        (51, 0, False, 11, 4),
        (51, 1, False, 0, 0),
        (60, 0, True, 7, 0),
    ]


def test_longest_wait_ties_are_broken_lexicographically_with_nulls_last(
    spark, fleet_of
):
    tasks = [
        rows.make_task(
            "tied",
            51,
            (None, 9),
            ("a", 9),
            ("B", 9),
            ("B", 9, "x", 7),
            ("B", 9, "x", 6),
            ("B", 9, "x"),
            ("A", 8),
        ),
        rows.make_task("unknown", None, ("A", None), ("Z", 0), ("Z", 0)),
        rows.make_task("idle"),
    ]
    report_df = contention.longest_wait_per_task(spark, fleet_of(tasks=tasks * 2))
    assert collect_by_key(report_df, "task_address", *report_df.columns[-5:]) == {
        "tied": ("B", 9, 6, "x", 7),
        "unknown": ("Z", 0, None, None, 3),
    }


def test_threadpool_waits_are_ranked_by_duration_descending(spark, fleet_of):
    tasks = [
        rows.make_task(
            "b", None, ("THREADPOOL", 5), ("THREADPOOL", 5), ("threadpool", 99)
        ),
        rows.make_task("a", None, ("THREADPOOL", None), ("THREADPOOL", 5)),
        rows.make_task("c", 51, ("THREADPOOL", 6)),
    ]
    report_df = pressure.threadpool_waits(spark, fleet_of(tasks=tasks * 2))
    assert collect_by_key(
        report_df, "sort_position", "task_address", "wait_duration_ms"
    ) == {
        1: ("c", 6),
        2: ("a", 5),
        3: ("b", 5),
        4: ("b", 5),
        5: ("a", None),
    }


def test_memory_grants_include_longest_wait_per_session(spark, fleet_of):
    grants = entries(
        "session_id request_id requested_kb wait_time_ms",
        (51, 0, 1536, 250),
        (52, 0),
        (99, 0, 1, 1),
    )
    tasks = [
        rows.make_task("b", 51, ("A", 1500)),
        rows.make_task("a", 51, ("Z", 1500), request_id=1),
        rows.make_task("0", 51, ("N",)),
    ]
    report_df = pressure.memory_grants(
        spark, fleet_of(captures=[rows.make_capture(grants=grants)] * 2, tasks=tasks)
    )
    assert collect_by_key(
        report_df,
        "session_id",
        "requested_mb",
        "granted_mb",
        "wait_time_s",
        "wait_type",
        "wait_duration_s",
    ) == {
        51: (1.5, None, 0.25, "Z", 1.5),
        52: (None,) * 5,
    }


def test_cpu_requests_are_ranked_by_worker_count_then_cpu_time(spark, fleet_of):
    session_transactions = entries(
        "session_id transaction_id is_snapshot",
        (50, 1, False),
        (50, 2, False),
        (51, 3, True),
        (52, 4, False),
    )
    running_requests = [
        rows.request(50, cpu_time=900),
        rows.request(51, parallel_worker_count=0, **STATEMENT_FIELDS),
        rows.request(52, parallel_worker_count=0, transaction_isolation_level=4),
        rows.request(
            53, parallel_worker_count=0, cpu_time=11, transaction_isolation_level=6
        ),
        *map(rows.request, (49, 99)),
    ]
    fleet = fleet_of(
        captures=[rows.make_capture(session_transactions=session_transactions)],
        requests=running_requests * 2,
        plan_cache=[BATCH],
    )
    assert collect_by_key(
        pressure.cpu_requests(spark, fleet),
        "sort_position",
        "session_id",
        "isolation_label",
        "statement",
    ) == {
        1: (53, "???", None),
        2: (51, "Read Committed", "SELECT 2"),
        3: (52, "Serializable", None),
        4: (50, "Read Committed Snapshot Isolation", None),
    }


def test_admin_connections_are_matched_within_same_capture(spark, fleet_of):
    endpoints = entries(
        "endpoint_id name",
        (1, "Dedicated Admin Connection"),
        (4, "dedicated admin connection"),
    )
    admin_sessions = [
        rows.session(51, endpoint_id=1),
        rows.session(99, endpoint_id=1),
        rows.session(53, endpoint_id=1, server="db2"),
    ]
    fleet = fleet_of(
        captures=[rows.make_capture(endpoints=endpoints)] * 2,
        sessions=[*admin_sessions, rows.session(52)] * 2,
    )
    assert values(
        pressure.admin_connection_users(spark, fleet), "session_id", "host_name"
    ) == [(51, "web1")]
