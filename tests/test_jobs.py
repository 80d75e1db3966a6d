"""Tests for batch jobs that persist tables: reruns, late-arriving data and interrupted runs."""

from datetime import date

import pytest

from fleetpulse import Store, Telemetry
from fleetpulse.plans.deadlocks import run_deadlock_report
from fleetpulse.plans.errors import ARCHIVE_TABLE, archive_errors, run_error_report
from fleetpulse.plans.snapshots import ingest_snapshots, count_request_history
from fleetpulse.plans.workload import run_duration_report
from fleetpulse.streaming.schema_changes import STATE_TABLE, merge_object_states
from tests import rows
from tests.rows import NOON, at
from tests.support import (
    make_arrow_table,
    collect_by_key,
    frame,
    write_landing_file,
    stopped,
    values,
)


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


def test_error_report_counts_unparseable_events_and_overwrites_detail_table(
    spark, fleet_of, target
):
    events = [
        rows.error(1, 208),
        rows.error(2),
        rows.error(3),
        rows.error(4, 50001, at(hours=-1)),
        rows.make_event(5, "<e"),
    ]
    results = run_error_report(fleet_of(event_log=events * 2), target)
    assert values(results["summary"], "error_number", "errors") == [(8134, 2), (208, 1)]
    assert values(results["totals"]) == [("db1", 5, 4, at(hours=-1), NOON)]
    assert values(results["unreadable"], "outcome", "events") == [("malformed", 1)]

    results = run_error_report(Telemetry.empty(spark), target)
    assert (
        results["summary"].count()
        == Store(spark, target).read("error_detail").count()
        == 0
    )


def test_duration_report_persists_only_user_workload(spark, fleet_of, target):
    events = [
        rows.make_rpc_completed_event(1, 7),
        rows.make_rpc_completed_event(2, 9, database_id=1),
        rows.make_event(3, None, "rpc_completed"),
    ]
    run_duration_report(fleet_of(event_log=[rows.make_rpc_completed_event(8)]), target)
    results = run_duration_report(fleet_of(event_log=events), target)
    assert values(Store(spark, target).read("completion_detail"), "event_id") == [1]
    assert values(results["unreadable"], "outcome", "events") == [("empty", 1)]


def test_deadlock_report_keeps_latest_events_and_counts_frames_by_object(
    fleet_of, target
):
    graph_xml = """<victim-list><victimProcess id="a"/></victim-list><process-list>
        <process id="a"><executionStack><frame/></executionStack></process>
        <process id="b"><executionStack><frame sqlhandle="0x0A"/><frame sqlhandle="0x0a"/></executionStack></process>
        </process-list>"""
    events = [
        *(rows.make_deadlock_event(n, graph_xml, at(hours=n)) for n in range(3)),
        rows.make_event(9, "<", "xml_deadlock_report"),
    ]
    cached_batch = rows.make_sql_batch("0a", "SELECT 1", database_id=5, object_id=11)
    results = run_deadlock_report(
        fleet_of(
            event_log=events, plan_cache=[cached_batch], db_catalog=[rows.SHOP_DATABASE]
        ),
        target,
        count=2,
    )
    assert set(values(results["frames"], "event_id")) == {1, 2}
    assert values(results["by_object"], "object_name", "is_victim", "frames") == [
        ("place_order", False, 4),
        (None, True, 2),
    ]
    assert values(results["unreadable"], "events") == [1]


def test_archive_overwrites_requested_partitions_and_drops_expired_ones(
    spark, fleet_of, target
):
    def run_archive(
        events: list[dict], day: int, first_day: int | None = None
    ) -> dict[int, int]:
        dates = date(2024, 3, day), first_day and date(2024, 3, first_day)
        return collect_by_key(
            archive_errors(fleet_of(event_log=events), target, *dates),
            "day(log_date)",
            "errors",
        )

    late_event = rows.error(4) | {"landed_at": at(days=2)}
    events = [
        rows.error(1),
        rows.error(2, time=at(hours=12)),
        rows.error(3, time=at(days=1)),
        late_event,
    ]
    assert run_archive(events, 13, first_day=1) == {10: 1, 11: 2, 12: 1}
    assert run_archive(events[2:], 11) == {10: 1, 11: 1, 12: 1}
    with stopped():
        run_archive(events, 30, first_day=1)
    assert run_archive([], 12) == {10: 1, 11: 1}
    assert run_archive(events, 26) == {11: 1}
    assert Store(spark, target).current().partitions(ARCHIVE_TABLE) == ["2024-03-11"]


def test_snapshots_are_upserted_by_key_and_leave_quarantine_when_capture_arrives(
    spark, tmp_path, target
):
    def get_counts(store: Store) -> list[tuple]:
        return values(
            count_request_history(store),
            "stored_rows",
            "quarantined_rows",
            "rows_with_dop",
            "cpu_time",
        )

    orphan_request = rows.request(53, captured_at=at(minutes=1))
    new_schema_path = str(
        write_landing_file(
            tmp_path, "requests", [rows.request(51, dop=2), orphan_request] * 2
        )
    )
    old_schema_path = str(
        write_landing_file(
            tmp_path,
            "requests",
            make_arrow_table("requests", [rows.request(52)]).drop_columns(["dop"]),
        )
    )
    captures_df = frame("captures", [rows.make_capture()])
    with stopped():
        ingest_snapshots(
            "requests", [new_schema_path, old_schema_path], captures_df, target
        )
    assert get_counts(
        ingest_snapshots("requests", new_schema_path, captures_df, target)
    ) == [(1, 1, 1, 10)]
    assert get_counts(
        ingest_snapshots(
            "requests", [new_schema_path, old_schema_path], captures_df, target
        )
    ) == [(2, 1, 1, 20)]

    captures_df = frame(
        "captures",
        [
            rows.make_capture(),
            rows.make_capture(captured_at=orphan_request["captured_at"]),
        ],
    )
    assert get_counts(
        ingest_snapshots("requests", old_schema_path, captures_df, target)
    ) == [(3, 0, 1, 30)]


@pytest.mark.parametrize(
    ("view", "row", "stored"),
    [("lock_requests", rows.lock("KEY"), 2), ("processes", rows.make_thread(51), 1)],
)
def test_ingest_keeps_identical_locks_but_deduplicates_other_views(
    spark, tmp_path, target, view, row, stored
):
    path = str(write_landing_file(tmp_path, view, [row, row]))
    for _ in range(2):
        store = ingest_snapshots(
            view, path, frame("captures", [rows.make_capture()]), target
        )
    assert store.read(view).count() == stored


def test_latest_object_state_is_unchanged_by_replayed_and_late_notifications(
    spark, target
):
    def merge_notifications(*notifications: dict) -> list[tuple]:
        states_df = merge_object_states(
            frame("ddl_messages", list(notifications)), target
        )
        return values(
            states_df,
            "object_name",
            "changes",
            "first_change",
            "last_event_type",
            "is_dropped",
        )

    initial_load = rows.notice(2, "ALTER_TABLE"), rows.notice(
        3, "DROP_TABLE", ObjectName="ORDERS"
    )
    late_notification = rows.notice(9, "CREATE_TABLE", at(days=-2)) | {
        "landed_at": at(days=1)
    }
    assert merge_notifications(*initial_load) == [
        ("orders", 2, NOON, "DROP_TABLE", True)
    ]
    with stopped():
        merge_notifications(late_notification)
    assert values(Store(spark, target).read(STATE_TABLE), "changes") == [2]
    assert merge_notifications(
        *initial_load, late_notification, rows.notice(10, PostTime=None)
    ) == [("orders", 3, at(days=-2), "DROP_TABLE", True)]
