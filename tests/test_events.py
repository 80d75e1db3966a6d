"""Tests for validating and parsing event XML. The malformed documents are synthetic test data."""

import random
import re
from datetime import UTC, datetime
from xml.etree import ElementTree

import pytest

from fleetpulse.functions.plain_events import extract_plain_timestamp
from fleetpulse.operators import completions, deadlocks, errors
from fleetpulse.operators.events import classify_events, extract_event_fields
from tests import rows
from tests.rows import NOON, at
from tests.support import (
    collect_by_key,
    executed_plans,
    frame,
    get_physical_plan,
    collect_records,
    get_shuffled_columns,
    values,
)

TIMESTAMP_ATTRIBUTE = 'timestamp="2024-03-10T12:00:00Z"'
PARSE_OUTCOME_CASES = [
    (f'<event name="e" {TIMESTAMP_ATTRIBUTE}></event>', "accepted"),
    (f"<event {TIMESTAMP_ATTRIBUTE}/>", "accepted"),
    (
        f'<?xml version="1.0"?>\n<!-- note --><event {TIMESTAMP_ATTRIBUTE}/>\n',
        "accepted",
    ),
    ('<event timestamp="2024-03-10T14:30:00+02:30"/>', "accepted"),
    ('<event timestamp="2024-03-10T12:00:00.000"/>', "accepted"),
    (
        f'<event {TIMESTAMP_ATTRIBUTE}><data name="a"><value>\x03</value></data></event>',
        "accepted",
    ),
    ('<event timestamp="2024-03-10T12:00Z"/>', "accepted"),
    ('<event timestamp="2024-03-10T12"/>', "accepted"),
    ('<event name="e" timestamp="20240310T120000Z"></event>', "accepted"),
    ('<event timestamp="20240310T0630-0530"/>', "accepted"),
    ('<event timestamp=" 2024-03-10T13:00:00,0+01 "/>', "accepted"),
    (f"\ufeff<event {TIMESTAMP_ATTRIBUTE}/>", "accepted"),
    (f"<!DOCTYPE event><event {TIMESTAMP_ATTRIBUTE}/>", "accepted"),
    (
        f'\ufeff<?xml version="1.0"?><!-- c -->\n<!DOCTYPE event [<!ELEMENT event ANY>]>\n<event {TIMESTAMP_ATTRIBUTE}/>',
        "accepted",
    ),
    (None, "empty"),
    ("", "empty"),
    (" \r\n\t", "empty"),
    ("no markup", "malformed"),
    (
        f'<event name="e" {TIMESTAMP_ATTRIBUTE}><data name="a"><value>cut of',
        "malformed",
    ),
    (f'<event name="e" {TIMESTAMP_ATTRIBUTE}></event>trailing', "malformed"),
    (
        f'<event name="e" {TIMESTAMP_ATTRIBUTE}></event><event name="e" {TIMESTAMP_ATTRIBUTE}></event>',
        "malformed",
    ),
    (
        f'<event name="e" {TIMESTAMP_ATTRIBUTE}><data name="a"><value>a & b</value></data></event>',
        "malformed",
    ),
    (
        f'<event name="e" {TIMESTAMP_ATTRIBUTE}><data name="a"><value>\x01</value></data></event>',
        "malformed",
    ),
    (
        f'<event name="e" {TIMESTAMP_ATTRIBUTE}><data name="a"><value>1</value></action></event>',
        "malformed",
    ),
    (f"<other {TIMESTAMP_ATTRIBUTE}/>", "malformed"),
    (f"<event {TIMESTAMP_ATTRIBUTE}></event></envelope><x>", "malformed"),
    (f"<event {TIMESTAMP_ATTRIBUTE}/><!DOCTYPE event>", "malformed"),
    ('<event name="e" timestamp="2024-03-10T12:0Z"></event>', "no_time"),
    ('<event name="e"></event>', "no_time"),
    ('<event name="e" timestamp="unknown"></event>', "no_time"),
    ('<event name="e" timestamp="2024"></event>', "no_time"),
    ('<event name="e" timestamp="2024-02-30T12:00:00Z"></event>', "no_time"),
]


def make_event_log_df(*documents: str | None):
    return frame(
        "event_log",
        [rows.make_event(event_id, xml) for event_id, xml in enumerate(documents)],
    )


def test_classifies_documents_by_parse_outcome(spark):
    actual = collect_by_key(
        classify_events(make_event_log_df(*dict(PARSE_OUTCOME_CASES))),
        "event_id",
        "outcome",
        "event_time",
    )
    assert [actual[event_id] for event_id in range(len(PARSE_OUTCOME_CASES))] == [
        (outcome, NOON if outcome == "accepted" else None)
        for _, outcome in PARSE_OUTCOME_CASES
    ]


def test_timestamp_accepts_comma_as_decimal_separator(spark):
    log_df = make_event_log_df('<event timestamp="2024-03-10T12:00:00,5Z"/>')
    assert values(classify_events(log_df), "event_time") == [at(milliseconds=500)]


def generate_event_xml(rng: random.Random) -> str:
    """Generate random event XML: usually in the plain layout, sometimes in another well-formed layout or malformed."""
    plain_tokens = [
        "x",
        "7",
        " ",
        "\n",
        "é🚚",
        "&lt;",
        "&amp;lt;",
        "&#x0D;",
        "&quot;",
        '="b"&gt;&lt;value&gt;',
        "'",
        "null",
    ]
    rare_tokens = ["&#65;", "<![CDATA[<b>]]>", "\r\n", ">", "\x03"]

    def generate_text() -> str:
        return "".join(
            rng.choice(rare_tokens if rng.random() < 0.04 else plain_tokens)
            for _ in range(rng.randrange(4))
        )

    body = ""
    for name in rng.choices("abcd", k=rng.randrange(5)):
        tag = rng.choice(["data", "action"])
        rare_suffixes = [
            f"name='{name}' >",
            f'name="{name}" package="b">\n<type name="a"/>',
        ]
        rare_suffixes.append(f'name="{name}" package="c">')
        tag_suffix = rng.choice([f'name="{name}">'] * 8 + rare_suffixes)
        text_xml = f"<text>{generate_text()}</text>" if rng.random() < 0.3 else ""
        value_xml = (
            f"<value>{generate_text()}</value>"
            if rng.random() < 0.95
            else rng.choice(["", "<value/>"])
        )
        body += f"<{tag} {tag_suffix}{value_xml}{text_xml}</{tag}>{rng.choice(['', '', ' '])}"
    xml = f'<event name="error_reported" {TIMESTAMP_ATTRIBUTE}>{body}</event>'
    if rng.random() < 0.2:
        offset = rng.randrange(xml.index(">"), len(xml))
        xml = rng.choice(
            [xml[:offset], xml[:offset] + rng.choice("<&\x01") + xml[offset:]]
        )
    return xml


def parse_with_element_tree(xml: str) -> tuple | None:
    try:
        event = ElementTree.fromstring(xml.replace("\x03", "?"))
    except ElementTree.ParseError:
        return None

    def get_field_text(name: str, child_tag: str) -> str | None:
        field = event.find(f"*[@name='{name}']")
        text = None if field is None else field.findtext(child_tag)
        return text if text and text.strip() else None

    return (
        *(get_field_text(name, "value") for name in "abcd"),
        get_field_text("a", "text"),
    )


def test_fast_path_and_full_parser_match_element_tree(spark):
    rng = random.Random(1)
    documents = [generate_event_xml(rng) for _ in range(4000)]
    log_df = make_event_log_df(*documents)
    columns = ["a", "b", "c", "d", "a_text"]
    fast_path_count = log_df.where(
        extract_plain_timestamp("event_data").isNotNull()
    ).count()
    expected = {
        event_id: fields
        for event_id, xml in enumerate(documents)
        if (fields := parse_with_element_tree(xml))
    }
    assert 1000 < fast_path_count < len(expected) - 500

    parsed_df = extract_event_fields(
        log_df, ["error_reported"], list("abcd"), columns, texts=["a"]
    )
    assert (
        collect_by_key(parsed_df.where("outcome = 'accepted'"), "event_id", *columns)
        == expected
    )


def test_error_fields_are_typed_and_not_truncated(spark):
    message = " a < b\x03 " + "long " * 20_000
    activity_id = "0A0A0A0A-0000-0000-0000-00000000000B-12"
    events = [
        rows.error(
            1,
            message=message,
            attach_activity_id=activity_id,
            stack=("0AFF", 20, -1),
            username=" ",
        ),
        rows.error(2, number="n/a", severity="1.5"),
    ]
    parsed_df = errors.readable_errors(frame("event_log", events * 2))
    columns = (
        "severity",
        "user_name",
        "activity_guid",
        "activity_sequence",
        "sql_handle",
        "offset_end",
    )
    assert collect_by_key(
        parsed_df, "event_id", "message", "error_number", *columns
    ) == {
        1: (
            message.replace("\x03", "?"),
            8134,
            None,
            None,
            activity_id[:36].lower(),
            12,
            "0aff",
            -1,
        ),
        2: (None,) * 8,
    }


@pytest.mark.parametrize("extra", ["", ' procname="a &amp; b"'])
def test_uses_only_innermost_stack_frame(spark, extra):
    frames = f'<frames><frame{extra} offsetStart="2"/><frame handle="0x0b" offsetStart="4" offsetEnd="6"/></frames>'
    xml = f'<event name="e" {TIMESTAMP_ATTRIBUTE}><action name="tsql_stack"><value>{frames}</value></action></event>'
    assert values(
        errors.readable_errors(make_event_log_df(xml)),
        "sql_handle",
        "offset_start",
        "offset_end",
    ) == [(None, 2, None)]


def test_ignored_and_system_error_filters_differ_on_edge_cases(spark):
    log_df = frame(
        "event_log",
        [
            rows.error(n, number)
            for n, number in enumerate([49999, 50000, 50001, 5701, "n/a"])
        ],
    )
    assert set(values(errors.exclude_ignored_errors(log_df), "error_number")) == {
        49999,
        50000,
    }
    assert set(values(errors.get_system_errors(log_df), "error_number")) == {
        49999,
        5701,
        None,
    }
    assert len(set(errors.IGNORED_ERROR_NUMBERS)) == 32


def test_resolve_errors_keeps_unmatched_rows_and_matches_negated_object_ids(fleet_of):
    fleet = fleet_of(
        event_log=[
            rows.error(1, database_id=5, stack=("0a", 20, -1)),
            rows.error(2, database_id=5, stack=("ff", 0, -1)),
            rows.error(3, database_id=6, stack=("0a", 0, 16)),
            rows.error(4, database_id=5, stack=("0a", 0, 16), server="db2"),
        ],
        plan_cache=[
            rows.make_sql_batch(
                "0a", "SELECT 1; SELECT 1/0;", object_id=-11, database_id=6
            )
        ],
        db_catalog=[rows.SHOP_DATABASE],
    )
    resolved_df = errors.resolve_errors(
        errors.get_system_errors(fleet.event_log), fleet.plan_cache, fleet.db_catalog
    )
    assert collect_by_key(
        resolved_df, "event_id", "database_name", "object_name", "statement"
    ) == {
        1: ("shop", "place_order", "SELECT 1/0;"),
        2: ("shop", None, None),
        3: (None, None, "SELECT 1;"),
        4: (None, None, None),
    }


def test_duration_stats_include_only_user_workload_and_truncate_mean(spark):
    events = [
        rows.make_rpc_completed_event(1, 1),
        rows.make_rpc_completed_event(2, 2, is_system="false"),
        rows.make_rpc_completed_event(3, 0),
        rows.make_rpc_completed_event(4, 50, database_id=4),
        rows.make_rpc_completed_event(5, 50, is_system="true"),
        rows.make_rpc_completed_event(6, 50, is_system="maybe"),
        *(
            rows.make_rpc_completed_event(event_id, 2**63 - 1, object_name="endless")
            for event_id in (7, 8)
        ),
    ]
    stats_df = completions.compute_duration_stats(
        completions.get_user_workload(frame("event_log", events))
    )
    assert collect_by_key(stats_df, "object_name", "executions", "avg_duration_us") == {
        None: (2, 1),
        "endless": (2, 2**63 - 1),
    }


def test_failed_call_events_are_ordered_by_sequence_not_arrival(spark):
    def make_activity(sequence: int, guid_char: str = "a") -> dict:
        return {"attach_activity_id": f"{guid_char * 36}-{sequence}"}

    log_df = frame(
        "event_log",
        [
            rows.error(1, 547, **make_activity(11)),
            rows.make_rpc_completed_event(2, statement="cleanup", **make_activity(12)),
            rows.error(3, 208, message="first", **make_activity(10)),
            rows.make_rpc_completed_event(4, statement="second", **make_activity(9)),
            rows.make_rpc_completed_event(
                5, statement="first", time=at(seconds=-5), **make_activity(1)
            ),
            rows.make_rpc_completed_event(6, statement="fine", **make_activity(1, "b")),
            rows.error(7, **make_activity(1, "c")),
        ],
    )
    calls_df = completions.find_failed_calls(
        errors.readable_errors(log_df), completions.get_valid_completions(log_df)
    )
    columns = (
        "events",
        "errors",
        "first_error_number",
        "completed_before",
        "last_good_statement",
        "start_time",
    )
    assert collect_by_key(calls_df, "left(activity_guid, 1)", *columns) == {
        "a": (5, 2, 208, 2, "second", at(seconds=-5)),
        "c": (1, 1, 8134, 0, None, NOON),
    }


def test_deadlock_explodes_to_one_row_per_frame_and_flags_all_victims(spark):
    graph_xml = """
        <victim-list><victimProcess id="p3"/><victimProcess id="p4"/></victim-list>
        <process-list>
          <process id="p1" spid="51" clientapp="R&amp;D" lasttranstarted="2024-03-10T11:59:59.500">
            <executionStack><frame line="2" sqlhandle="0x0A">WHERE x &lt; y</frame></executionStack></process>
          <process id="p2"><executionStack/></process>
          <process id="p3" spid="n/a" clientapp=" "><executionStack><frame/><frame line="9"/></executionStack></process>
          <process id="p4"><executionStack><frame/></executionStack></process>
        </process-list>
        <resource-list><keylock objectname="b" indexname="pk"/><pagelock/><pagelock objectname="a"/></resource-list>"""
    frames_df = deadlocks.explode_deadlock_frames(
        deadlocks.parse_deadlocks(
            frame("event_log", [rows.make_deadlock_event(1, graph_xml)] * 2)
        )
    )
    actual = collect_records(frames_df.orderBy("process_no", "frame_no"))
    assert [
        (row["process_no"], row["frame_no"], row["is_victim"], row["line"])
        for row in actual
    ] == [
        (1, 1, False, 2),
        (3, 1, True, None),
        (3, 2, True, 9),
        (4, 1, True, None),
    ]
    assert [
        (row["spid"], row["client_app"], row["sql_handle"]) for row in actual[:2]
    ] == [
        (51, "R&D", "0a"),
        (None, None, None),
    ]
    assert actual[0]["transaction_start"] == datetime(
        2024, 3, 10, 11, 59, 59, 500_000, tzinfo=UTC
    )
    assert set(
        values(frames_df, "page_lock_object", "key_lock_object", "key_lock_index")
    ) == {(None, "b", "pk")}


def test_latest_deadlocks_are_limited_per_server_before_shuffle(spark):
    log = [
        rows.make_deadlock_event(event_id, "", at(minutes=min(event_id, 3)))
        for event_id in range(5)
    ]
    log += [
        rows.make_deadlock_event(9, "", at(days=-9), "db2"),
        rows.make_event(10, "<event", "xml_deadlock_report"),
    ]
    log = frame("event_log", log * 2)
    with executed_plans() as plans:
        latest_df = deadlocks.get_latest_deadlocks(
            log, deadlocks.build_deadlock_index(log), count=3
        )
    assert collect_by_key(latest_df, "event_id", "deadlock_no") == {
        4: 1,
        3: 2,
        2: 3,
        9: 1,
    }
    assert "row_number(), 3, Partial" in plans[0].toString()
    assert not any(
        "event_data" in columns or "processes" in columns
        for columns in get_shuffled_columns(plans[0])
    )
    top_down_operators = re.findall(
        "from_xml|Exchange hash|BroadcastHashJoin",
        get_physical_plan(latest_df).toString(),
    )
    assert top_down_operators == ["from_xml", "Exchange hash", "BroadcastHashJoin"]


def test_events_are_filtered_before_shuffle_and_parsed_once(sample):
    plan = get_physical_plan(
        completions.get_user_workload(sample.event_log).select("event_id", "duration")
    ).toString()
    assert re.findall("Exchange|is_user#\\d+\\)|ArrowEvalPython", plan)[0] == "Exchange"
    assert plan.count("ArrowEvalPython") == 1
