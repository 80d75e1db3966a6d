"""The session activity and executing reports: what they select, what they match, and their options."""

import pytest
from fleetpulse.plans.executing import ExecutingOptions, run_executing_report
from tests import rows
from tests.rows import at
from tests.support import collect_by_key, values


@pytest.mark.parametrize(
    "build",
    [
        lambda: ExecutingOptions(filter_name="colour"),
        lambda: ExecutingOptions(filter_value="web"),
        lambda: ExecutingOptions(sort_by="luck"),
    ],
)
def test_invalid_options_are_rejected_without_a_session(build):
    with pytest.raises(ValueError):
        build()


@pytest.fixture
def blocked_pair(fleet_of):
    """Session 51 waits for a key that session 52 holds, while session 53 waits on a timer."""
    plan = {
        "plan_handle": "0p",
        "statement_start_offset": 0,
        "statement_end_offset": -1,
        "query_plan": "<plan/>",
    }
    key_wait = ("LCK_M_X", 5, "keylock hobtid=700 dbid=5", 52)
    return fleet_of(
        processes=[rows.make_thread(51, 52), rows.make_thread(52)],
        sessions=[
            rows.session(51, settings={"language": "Deutsch"}),
            rows.session(52, host_name="Batch7"),
            rows.session(53),
        ],
        requests=[
            rows.request(51, blocking_session_id=52, cpu_time=1234567),
            rows.request(
                52,
                sql_handle="0a",
                plan_handle="0p",
                statement_start_offset=20,
                cpu_time=900,
            ),
            rows.request(53, wait_type="WAITFOR", cpu_time=5000),
        ],
        tasks=[
            rows.make_task("a", 51, key_wait),
            rows.make_task("b", 52),
            rows.make_task("c", 53),
        ],
        lock_requests=[rows.lock("KEY", "(ab)", 700)] * 3,
        plan_cache=[
            rows.make_sql_batch(
                "0a", "SELECT 1; SELECT 2;", database_id=5, object_id=11, plans=[plan]
            )
        ],
        captures=[rows.make_capture()],
        db_catalog=[rows.SHOP_DATABASE],
    )


@pytest.mark.parametrize(
    ("options", "sessions"),
    [
        (ExecutingOptions(benign_waits=True, sort_by="cpu_time"), [51, 53, 52]),
        (ExecutingOptions(benign_waits=True, blocking_only=True), [51, 52]),
        (ExecutingOptions("host", "BATCH"), [52]),
        (ExecutingOptions("object", "dbo.place"), [52]),
    ],
)
def test_executing_report_filters_and_sorts(blocked_pair, options, sessions):
    assert (
        values(run_executing_report(blocked_pair, options)["requests"], "session_id")
        == sessions
    )


def test_executing_report_delivers_its_sections(blocked_pair):
    assert list(run_executing_report(blocked_pair)) == ["requests", "blocking"]
    sections = run_executing_report(
        blocked_pair, ExecutingOptions(open_transactions=True, server_info=True)
    )
    assert collect_by_key(
        sections["requests"], "session_id", "blocker_statement", "blocker_object_name"
    ) == {
        51: ("SELECT 2;", "dbo.place_order"),
        52: (None, None),
    }
    assert collect_by_key(sections["blocking"], "session_id", "direct_waiters") == {
        51: None,
        52: 1,
    }
    assert (sections["open_transactions"].count(), sections["servers"].count()) == (
        0,
        1,
    )
