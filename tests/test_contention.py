"""Tests for blocking, waits, locks and counter deltas using synthetic captures."""

from collections import Counter
from xml.etree import ElementTree

from fleetpulse.cluster import checkpoint
from fleetpulse.keys import REQUEST_KEY
from fleetpulse.plans.contention import lock_tree, waiter_blocker_report
from tests import rows
from tests.rows import at
from tests.support import collect_by_key, run_reference_sql, collect_records, values

# Blocking chain: 53 -> 52 -> 51 (idle). 61, 62 and 63 form a cycle that blocks 64. The blocker of 70 is not a session.
BLOCKERS = {52: 51, 53: 52, 61: 62, 62: 63, 63: 61, 64: 61, 70: -2}
THREADS = [
    rows.make_thread(51, status="sleeping  "),
    *(rows.make_thread(spid, blocker) for spid, blocker in BLOCKERS.items()),
    rows.make_thread(53, 51, request_id=1),
    rows.make_thread(52, 53, server="db2"),
] * 2


def test_flattened_lock_trees_match_resolved_locks(spark, sample_source):
    def get_request_key(row: dict) -> tuple:
        return tuple(row[key] for key in REQUEST_KEY)

    actual, expected = Counter(), Counter()
    for row in collect_records(lock_tree(spark, sample_source)):
        databases = ElementTree.fromstring(row["lock_tree"])
        assert len(databases) == row["locked_databases"]
        for database in databases:
            for db_lock in database.findall("locks"):
                actual[get_request_key(row), db_lock.findtext("request_mode")] += int(
                    db_lock.findtext("locks")
                )
            for locked_object in database.findall("objects"):
                object_key = database.findtext("database_name"), locked_object.findtext(
                    "object_name"
                )
                for lock in locked_object.findall("locks"):
                    actual[
                        get_request_key(row), object_key, lock.findtext("lock_type")
                    ] += int(lock.findtext("locks"))
    for row in run_reference_sql(sample_source, "resolved_locks").to_pylist():
        if row["lock_type"] != "DATABASE":
            expected[
                get_request_key(row),
                (row["database_name"], row["object_name"]),
                row["lock_type"],
            ] += row["locks"]
    for row in run_reference_sql(sample_source, "lock_summary").to_pylist():
        if row["lock_type"] == "DATABASE":
            expected[get_request_key(row), row["request_mode"]] += 1
    assert actual == expected


def test_large_lock_tree_is_split_into_bounded_well_formed_xml_parts(spark, fleet_of):
    # The control characters are synthetic test data.
    fleet = fleet_of(
        lock_requests=[
            rows.lock("APPLICATION", f"job\x03\uffff<{n}>") for n in range(50_000)
        ]
    )
    parts = collect_by_key(lock_tree(spark, fleet), "part", "lock_tree")
    assert (
        sorted(parts) == list(range(1, 51)) and max(map(len, parts.values())) < 250_000
    )
    actual = [
        lock.text
        for xml in parts.values()
        for lock in ElementTree.fromstring(xml).iter("resource_description")
    ]
    assert sorted(actual) == sorted(f"job??<{n}>" for n in range(50_000))


def test_waiter_report_includes_page_details_when_enabled(spark, fleet_of):
    tasks = [
        rows.make_task(
            "lock",
            51,
            ("LCK_M_X", 5, "pagelock fileid=1 pageid=90 dbid=5 associatedObjectId=700"),
        ),
        rows.make_task("latch", 51, ("PAGELATCH_UP", 5, "2:1:3")),
        rows.make_task("other", 51, ("OLEDB", 5, "2:1:3")),
    ]
    fleet = fleet_of(
        sessions=[rows.session(51)],
        requests=[rows.request(51, blocking_session_id=52)],
        tasks=tasks,
    )
    report_df = waiter_blocker_report(spark, fleet, pages=True)
    assert collect_by_key(
        report_df, "task_address", "page_id", "page_class", "hobt_id"
    ) == {
        "lock": (90, "*", 700),
        "latch": (3, "SGAM", None),
        "other": (None, None, None),
    }
