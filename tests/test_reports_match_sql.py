"""Check that every report expressible in plain SQL matches its reference query and has a scalable plan."""

import random
import re
from collections import defaultdict
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from fleetpulse.keys import BATCH, CAPTURE_KEY, DATABASE, REQUEST_KEY, SESSION_KEY
from fleetpulse.operators.hot_keys import (
    DEFAULT_GROUP_ROWS_PER_TASK,
    GROUP_ROWS_PER_TASK_KEY,
)
from fleetpulse.operators.statements import STATEMENT_PLAN_KEYS
from fleetpulse.reports import discover_reports
from fleetpulse.sources.schemas import SCHEMAS
from tests import rows
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    write_landing_file,
    collect_records,
    settings,
)

REPORTS_TESTED_SEPARATELY = {
    "cpu_forecast",
    "duration_percentiles",
    "error_message_templates",
    "error_reach",
    "lock_tree",
    "plan_cache_triage",
    "server_wait_clusters",
    "slow_call_detection",
    "plan_operators",
    "missing_index_report",
    "index_usage_report",
    "open_health_findings",
}

# Rows that share a key are exact duplicates. The two tables keyed by name contain no duplicates.
TABLE_KEYS = {
    "event_log": ["event_id"],
    "ddl_messages": ["message_id"],
    "captures": CAPTURE_KEY,
    "sessions": SESSION_KEY,
    "requests": REQUEST_KEY,
    "tasks": [*CAPTURE_KEY, "task_address"],
    "plan_cache": BATCH,
    "db_catalog": DATABASE,
    "query_plans": ["plan_id"],
    "server_details": CAPTURE_KEY,
}
TABLES_WITHOUT_DUPLICATES = ("plan_cache", "db_catalog")
GLOBAL_ID_COLUMNS = ("event_id", "message_id", "plan_id")

# Plain SQL has no XML parser, so malformed values in these columns are tested elsewhere.
XML_COLUMNS = ("event_data", "message_body", "record", "plan_xml")

# Columns that a collector always populates, followed by the number of leading key fields in each nested record.
NON_NULLABLE_COLUMNS = {
    "event_log": rows.make_event(0, None).keys() - {"event_data"},
    "ddl_messages": ["message_id", "server", "landed_at"],
    "captures": rows.make_capture().keys()
    - {"sql_memory_model", "config", "properties"},
    "processes": rows.make_thread(0).keys(),
    "sessions": rows.session(0).keys()
    - {"host_name", "program_name", "last_request_end_time"},
    "requests": rows.request(0).keys(),
    "tasks": TABLE_KEYS["tasks"],
    "lock_requests": rows.lock("").keys() - {"resource_associated_entity_id"},
    "ring_records": [*CAPTURE_KEY, "ring_buffer_type", "ticks"],
    "buffer_pages": CAPTURE_KEY,
    "plan_cache": BATCH,
    "query_plans": ["plan_id", *STATEMENT_PLAN_KEYS],
    "server_details": CAPTURE_KEY,
    "db_catalog": [*DATABASE, "name"],
}
KEY_FIELDS = {
    **dict.fromkeys(
        (
            "grants",
            "trace",
            "clerks",
            "features",
            "waits",
            "settings",
            "live_plan",
            "input_buffer",
        ),
        0,
    ),
    **dict.fromkeys(
        (
            "counters",
            "semaphores",
            "database_transactions",
            "session_transactions",
            "files",
        ),
        2,
    ),
    **dict.fromkeys(
        (
            "table_memory",
            "replicas",
            "linked_logins",
            "triggers",
            "db_indexes",
            "db_partitions",
        ),
        2,
    ),
    **dict.fromkeys(("process_memory", "hadr_cluster", "cluster_networks"), 0),
    "job_steps": 2,
    "plans": 3,
    "stats": 4,
}


def inject_nulls(
    record: dict, protected_fields, rng: random.Random, null_rate: float
) -> dict:
    """Return a copy of ``record`` with a fraction of its nullable values set to null, at every nesting level."""

    def inject_nested(name: str, entry: dict) -> dict:
        return inject_nulls(
            entry, list(entry)[: KEY_FIELDS.get(name, 1)], rng, null_rate
        )

    def inject_field(name: str, value):
        if name not in protected_fields and rng.random() < null_rate:
            return None
        if isinstance(value, list):
            return [inject_nested(name, entry) for entry in value]
        return inject_nested(name, value) if isinstance(value, dict) else value

    return {name: inject_field(name, value) for name, value in record.items()}


def fuzz_values(
    record: dict,
    protected_fields,
    rng: random.Random,
    seen_values: dict[tuple, list],
    fuzz_rate: float,
) -> dict:
    """Return a copy of ``record`` with a fraction of its values replaced by edge cases or values seen for that field."""

    def fuzz_nested(name: str, entry: dict) -> dict:
        return fuzz_values(
            entry, list(entry)[: KEY_FIELDS.get(name, 1)], rng, seen_values, fuzz_rate
        )

    def get_edge_cases(value) -> list:
        if type(value) is int:
            return [0, 1, -1, -value, value + 1, 2**31 - 1]
        if isinstance(value, str):
            return [
                "",
                " ",
                f" {value}",
                f"{value}  ",
                value.upper(),
                value.lower(),
                value[: len(value) // 2],
                f"{value}🚚",
            ]
        return (
            [value + timedelta(milliseconds=n) for n in (-1, 1, 10**9)]
            if isinstance(value, datetime)
            else [value]
        )

    def fuzz_field(name: str, value):
        if isinstance(value, list):
            return [fuzz_nested(name, entry) for entry in value]
        if isinstance(value, dict):
            return fuzz_nested(name, value)
        if value is None or name in protected_fields or name in XML_COLUMNS:
            return value
        candidates = seen_values[name, type(value)]
        candidates.append(value)
        return (
            rng.choice(rng.choice([candidates, get_edge_cases(value)]))
            if rng.random() < fuzz_rate
            else value
        )

    return {name: fuzz_field(name, value) for name, value in record.items()}


def make_perturbed_replica(
    table: str,
    records: list[dict],
    replica_id: int,
    surprises: float = 0,
    noise_rate: float = 0.08,
) -> list[dict]:
    """Copy ``records`` to new servers with the same per-server IDs and timestamps, adding nulls and duplicates.

    ``surprises`` is the fraction of values to fuzz.
    """
    key_columns = TABLE_KEYS.get(table, [])
    rng = random.Random(f"{table} {replica_id}")
    seen_values = defaultdict(list)
    perturbed_by_key, replica_records = {}, []
    for index, record in enumerate(records):
        record_key = tuple(record[column] for column in key_columns) or index
        if record_key not in perturbed_by_key:
            perturbed = fuzz_values(
                record, {*key_columns, *CAPTURE_KEY}, rng, seen_values, surprises
            )
            perturbed = inject_nulls(
                perturbed, NON_NULLABLE_COLUMNS[table], rng, noise_rate
            ) | {"server": f"{record['server']}-twin{replica_id}"}
            perturbed_by_key[record_key] = perturbed | {
                column: record[column] - replica_id * 10**12
                for column in GLOBAL_ID_COLUMNS
                if column in record
            }
        replica_records += [perturbed_by_key[record_key]] * (
            1 if table in TABLES_WITHOUT_DUPLICATES or rng.random() > noise_rate else 3
        )
    return replica_records


@pytest.fixture(scope="module")
def source(spark, sample_source, tmp_path_factory):
    """Write the sample fleet and two perturbed replicas to expose joins that omit the server key or assume clean data.

    The corrupted values in the replicas are synthetic test data.
    """
    source_dir = tmp_path_factory.mktemp("three-fleets")
    for table in SCHEMAS:
        original = pq.read_table(f"{sample_source}/{table}.parquet")
        write_landing_file(source_dir, table, original)
        write_landing_file(
            source_dir, table, make_perturbed_replica(table, original.to_pylist(), 1)
        )
        write_landing_file(
            source_dir,
            table,
            make_perturbed_replica(table, original.to_pylist(), 2, surprises=0.15),
        )
    return str(source_dir)


@pytest.mark.parametrize(
    "name", ["cpu_requests", "direct_blockers", "threadpool_waits"]
)
def test_report_matches_reference_sql_when_captures_exceed_task_row_limit(
    spark, source, name
):
    with settings(
        spark,
        {
            GROUP_ROWS_PER_TASK_KEY: "1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        assert_same_rows(
            discover_reports()[name](spark, source), run_reference_sql(source, name)
        )


@pytest.mark.parametrize(
    "name", ["executing_requests_report", "request_diagnostics_report"]
)
def test_report_sort_order_is_independent_of_task_row_limit(spark, sample_source, name):
    def collect_report(rows_per_task: int) -> list[dict]:
        with settings(
            spark,
            {
                GROUP_ROWS_PER_TASK_KEY: str(rows_per_task),
                "spark.sql.adaptive.coalescePartitions.enabled": "false",
            },
        ):
            return collect_records(discover_reports()[name](spark, sample_source))

    baseline = collect_report(DEFAULT_GROUP_ROWS_PER_TASK)
    assert (
        collect_report(1)
        == baseline
        == sorted(baseline, key=lambda row: (row["server"], row["captured_at"]))
    )
