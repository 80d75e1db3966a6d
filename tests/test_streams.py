"""Test that streaming results match batch SQL regardless of arrival order, micro-batch boundaries and restarts."""

import os
import random
import shutil
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from time import monotonic, sleep

import pyarrow.parquet as pq
import pytest

from fleetpulse import Store, Telemetry
from fleetpulse.operators.events import classify_events
from fleetpulse.plans.errors import error_totals
from fleetpulse.reports import discover_reports
from fleetpulse.sources.files import read_event_xml, stream_table
from fleetpulse.sources.schemas import SCHEMAS
from fleetpulse.streaming import (
    cpu_load,
    deltas,
    event_import,
    event_log,
    schema_changes,
)
from tests import rows
from tests.rows import at
from tests.support import (
    assert_same_rows,
    collect_by_key,
    executed_plans,
    run_reference_sql,
    write_landing_file,
    settings,
    get_shuffled_columns,
    stopped,
    values,
)

STREAM_SOURCE_TABLES = {
    "event_log_ingest": "event_log",
    "error_summary_stream": "event_log",
    "ddl_audit_stream": "ddl_messages",
    "cpu_load_stream": "ring_records",
    "counter_deltas_stream": "requests",
}


@pytest.mark.parametrize(("name", "table"), STREAM_SOURCE_TABLES.items())
def test_stream_matches_batch_with_out_of_order_duplicate_and_backdated_input(
    spark, sample_source, tmp_path, name, table
):
    for static_table in SCHEMAS.keys() - {table}:
        shutil.copy(f"{sample_source}/{static_table}.parquet", tmp_path)
    all_rows = pq.read_table(f"{sample_source}/{table}.parquet")
    shuffled_indices = random.Random(7).sample(range(len(all_rows)), len(all_rows))
    midpoint = len(shuffled_indices) // 2

    def run_stream():
        return discover_reports()[name](spark, str(tmp_path), str(tmp_path / "target"))

    write_landing_file(tmp_path, table, all_rows.take(shuffled_indices[:midpoint]))
    with stopped(after_publishing=True):
        run_stream()
    os.utime(
        write_landing_file(
            tmp_path, table, all_rows.take(shuffled_indices[midpoint - 100 :])
        ),
        (0, 0),
    )
    assert_same_rows(run_stream(), run_reference_sql(tmp_path, name))


def test_event_ingest_quarantines_raw_text_and_loads_each_file_once(spark, tmp_path):
    def ingest() -> Store:
        pattern = f"{tmp_path}/event_log.parquet/*.parquet"
        target = str(tmp_path / "target")
        return event_log.ingest_event_files(
            spark, pattern, target, event_name="error_reported", files_per_batch=1
        )

    # The control characters and the truncated event are synthetic test data.
    write_landing_file(
        tmp_path,
        "event_log",
        [
            rows.error(1, message="a\x03"),
            rows.make_event(2, "<event \x03"),
            rows.make_rpc_completed_event(3),
        ],
    )
    with stopped():
        ingest()
    store = ingest()
    assert values(
        store.read(event_log.EVENTS_TABLE), "event_id", "contains(event_data, 'a?')"
    ) == [(1, True)]
    assert values(store.read(event_log.QUARANTINE_TABLE), "outcome", "event_data") == [
        ("malformed", "<event \x03")
    ]
    assert ingest().current().number == 1


def test_stream_starts_with_empty_source_and_ingests_backdated_files(spark, tmp_path):
    def ingest_and_count_events() -> list[int]:
        return values(
            event_log.event_log_ingest(spark, str(tmp_path), str(tmp_path / "target")),
            "events",
        )

    assert ingest_and_count_events() == []
    write_landing_file(tmp_path, "event_log", [rows.error(1)])
    assert ingest_and_count_events() == [1]
    os.utime(write_landing_file(tmp_path, "event_log", [rows.error(2)]), (0, 0))
    assert ingest_and_count_events() == [2]


def test_raw_xml_import_produces_event_log_readable_by_reports(spark, tmp_path):
    def write_xml(relative_path: str, text: str) -> None:
        (tmp_path / "xml" / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "xml" / relative_path).write_text(text, encoding="utf-8")

    def run_import() -> Store:
        return event_import.import_event_xml(
            spark, f"{tmp_path}/xml/*/*.xml", str(tmp_path / "target")
        )

    # The truncated event is synthetic test data.
    valid_xml = rows.make_event_xml(
        "error_reported", error_number=208, message="two\nlines 🚚"
    )
    truncated_xml = valid_xml[:90]
    write_xml(
        "db 1+a/0.xml",
        f'\ufeff<?xml version="1.0"?>\n<events>\n{valid_xml}\n{truncated_xml}{valid_xml}\n</events>\n',
    )
    with stopped(after_publishing=True):
        run_import()
    write_xml("server=db%5C2/0.xml", valid_xml * 300)
    os.utime(tmp_path / "xml/server=db%5C2/0.xml", (0, 0))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "10k"}):
        fleet = Telemetry.empty(spark).with_stored(run_import().root)

    events = collect_by_key(fleet.event_log, "event_id", "server", "event_data")
    assert Counter(events.values()) == {
        ("db 1+a", valid_xml): 2,
        ("db 1+a", truncated_xml): 1,
        ("db\\2", valid_xml): 300,
    }
    totals = collect_by_key(
        error_totals(spark, fleet), "server", "captured_errors", "readable_errors"
    )
    assert totals == {"db 1+a": (3, 2), "db\\2": (300, 300)}


def test_import_partitions_by_day_without_shuffling_event_data(spark, tmp_path):
    (tmp_path / "db1").mkdir()
    events = [
        rows.make_event_xml("error_reported", error_number=number)
        for number in range(4)
    ]
    for index, event in enumerate(events):
        path = tmp_path / "db1" / f"{index}.xml"
        path.write_text(event * 2)
        os.utime(path, (0, at(days=index % 2).timestamp()))
    with executed_plans() as plans:
        store = event_import.import_event_xml(
            spark, f"{tmp_path}/db1/*.xml", str(tmp_path / "target")
        )

    assert plans and not any(
        "event_data" in columns
        for plan in plans
        for columns in get_shuffled_columns(plan)
    )
    assert (
        len(
            collect_by_key(store.read(event_import.LOG_TABLE), "event_id", "event_data")
        )
        == 8
    )
    for day, expected in {
        "2024-03-10": events[::2],
        "2024-03-11": events[1::2],
    }.items():
        assert Counter(
            values(store.read(event_import.LOG_TABLE, [day]), "event_data")
        ) == dict.fromkeys(expected, 2)


def test_xml_reader_preserves_valid_events_and_malformed_fragments(spark, tmp_path):
    # The malformed fragments are synthetic test data.
    base_xml = rows.make_event_xml("error_reported", message="TEXT")
    valid_events = [
        base_xml,
        base_xml.replace("<event ", "<event\n"),
        base_xml.replace("<event ", "<event\t").replace("</event>", "</event\n>"),
        base_xml.replace("TEXT", "<![CDATA[<event x> ]] <]]>"),
        base_xml.replace("TEXT", "<!-- <event y> --><event_part>1</event_part>"),
        base_xml[: base_xml.index(">")] + "/>",
    ]
    malformed_fragments = [
        "<eve",
        "stray text",
        "</value></data></event>",
        valid_events[3][: valid_events[3].index("<event x")],
        base_xml[:-8],
    ]
    fragments = [
        fragment
        for event in valid_events
        for malformed in malformed_fragments
        for fragment in (event, malformed)
    ]
    (tmp_path / "0.xml").write_text(
        "<!-- <event z> --><events>" + "\n".join(valid_events) + "".join(fragments)
    )
    for split_size in ("1m", "300b"):
        with settings(spark, {"spark.sql.files.maxPartitionBytes": split_size}):
            actual = values(
                classify_events(read_event_xml(spark, [str(tmp_path)])),
                "event_data",
                "outcome",
            )
        assert Counter(actual) == Counter(
            (text, "accepted" if text in valid_events else "malformed")
            for text in valid_events + fragments
        )


def test_files_with_glob_characters_in_path_are_read_once(spark, tmp_path):
    servers = ["db1", "db2\\SALES", "db[3]", "db{4}*"]
    for event_id, server in enumerate(servers):
        event = rows.error(event_id, server=server)
        write_landing_file(tmp_path / "in" / server, "event_log", [event])
        (tmp_path / "in" / server / "0.xml").write_text(event["event_data"])

    ingest_store = event_log.ingest_event_files(
        spark, f"{tmp_path}/in/*/*/*.parquet", str(tmp_path / "loaded")
    )
    import_store = event_import.import_event_xml(
        spark, f"{tmp_path}/in/*/*.xml", str(tmp_path / "imported")
    )
    assert collect_by_key(
        event_log.summarize_ingestion(ingest_store), "server", "deliveries"
    ) == dict.fromkeys(servers, 1)
    assert (
        sorted(values(import_store.read(event_import.LOG_TABLE), "server")) == servers
    )


def test_source_and_target_paths_support_instance_names(spark, tmp_path):
    source = tmp_path / "db2\\SALES[1]"
    target = tmp_path / "tables" / "db2\\SALES[1]"
    write_landing_file(source, "event_log", [rows.error(1), rows.error(2)])
    assert values(
        event_log.event_log_ingest(spark, str(source), str(target)), "deliveries"
    ) == [2]
    assert values(error_totals(spark, str(source)), "captured_errors") == [2]


def test_ddl_audit_uses_host_of_session_active_at_event_time(spark, fleet_of, tmp_path):
    # The incomplete and truncated notifications are synthetic test data.
    notifications = [
        rows.notice(1, "CREATE_TABLE", at(hours=-3)),
        rows.notice(2, "ALTER_TABLE", at(minutes=-1)),
        rows.notice(3, "DROP_TABLE", at(days=2)),
        rows.notice(4, "GRANT_DATABASE", ObjectName=None),
        rows.notice(5, SchemaName=" "),
        rows.notice(6) | {"message_body": "<EVENT_INSTANCE><EventType>DROP_TA"},
        rows.notice(7) | {"message_body": None},
    ]
    sessions = [
        rows.session(51, host_name="old name", captured_at=at(minutes=-30)),
        rows.session(51, host_name="first"),
        rows.session(
            51, host_name="second", login_time=at(days=2), captured_at=at(days=3)
        ),
    ]
    messages_df = stream_table(
        spark,
        "ddl_messages",
        str(write_landing_file(tmp_path, "ddl_messages", notifications).parent),
    )
    store = schema_changes.audit_schema_changes(
        messages_df, fleet_of(sessions=sessions), str(tmp_path / "target")
    )
    assert values(
        schema_changes.read_audit(store), "message_id", "host_name", "message_body"
    ) == [
        (message_id, host, notifications[message_id - 1]["message_body"])
        for message_id, host in ((3, "second"), (2, "first"), (1, None))
    ]
    quarantine_df = store.read(schema_changes.QUARANTINE_TABLE)
    assert collect_by_key(quarantine_df, "message_id", "outcome") == {
        5: "incomplete",
        6: "malformed",
    }


def test_delta_across_midnight_is_emitted_when_earlier_sample_arrives_late(
    spark, fleet_of, tmp_path
):
    before_midnight = at(hours=12, seconds=-5)
    after_midnight = at(hours=12, seconds=5)
    fleet = fleet_of(
        captures=[
            rows.make_capture(captured_at=before_midnight),
            rows.make_capture(captured_at=after_midnight, capture_seq=2),
        ]
    )
    for time, reads, expected in (
        (after_midnight, 25, []),
        (before_midnight, 10, [(after_midnight, 15)]),
    ):
        landing_dir = write_landing_file(
            tmp_path, "requests", [rows.request(51, captured_at=time, reads=reads)]
        ).parent
        requests_df = stream_table(spark, "requests", str(landing_dir))
        store = deltas.stream_request_deltas(
            requests_df, fleet, str(tmp_path / "target")
        )
        assert (
            values(store.read(deltas.DELTAS_TABLE), "captured_at", "reads_delta")
            == expected
        )


def test_running_stream_picks_up_captures_written_after_start(spark, tmp_path):
    store = Store(spark, str(tmp_path / "target"))

    def write_capture(time):
        write_landing_file(tmp_path, "captures", [rows.make_capture(captured_at=time)])
        write_landing_file(
            tmp_path, "ring_records", [rows.make_cpu_record(1, 0, captured_at=time)]
        )

    def await_version(version: int):
        deadline = monotonic() + 120
        while (
            store.current().number < version
            and not future.done()
            and monotonic() < deadline
        ):
            sleep(0.1)

    write_capture(at(hours=1))
    with ThreadPoolExecutor() as executor:
        future = executor.submit(
            cpu_load.cpu_load_stream, spark, str(tmp_path), store.root, every="1 second"
        )
        try:
            await_version(1)
            write_capture(at(hours=2))
            await_version(2)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sorted(values(future.result(), "window_start")) == [at(hours=1), at(hours=2)]
