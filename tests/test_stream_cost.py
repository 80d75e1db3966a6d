"""Test that the number of rows read by a small micro-batch does not grow with the stored history."""

import json
from collections.abc import Callable
from pathlib import Path

import pytest

from fleetpulse.reports import discover_reports
from fleetpulse.sources.schemas import SCHEMAS
from tests import rows
from tests.rows import at
from tests.support import assert_same_rows, run_reference_sql, write_landing_file

ROWS_PER_DAY = 200


def count_input_rows(spark, log_dir: Path, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total input rows of its tasks, as recorded in the Spark event log."""
    log_dir.mkdir()
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "run", jvm.scala.Option.empty(), log_uri, log_conf
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        action()
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "run").read_text().splitlines())
    return sum(
        event["Task Metrics"]["Input Metrics"]["Records Read"]
        for event in events
        if "Task Metrics" in event
    )


def write_daily_data(source: Path, day: int, row_count: int) -> None:
    """Write ``row_count`` rows per table for the given day, with no references to rows from other days."""
    ids_and_times = [
        (day * ROWS_PER_DAY + n, at(days=day, seconds=10 * n)) for n in range(row_count)
    ]
    tables = {
        "captures": [
            rows.make_capture(captured_at=time, capture_seq=n)
            for n, time in ids_and_times
        ],
        "requests": [
            rows.request(51, captured_at=time, reads=n) for n, time in ids_and_times
        ],
        "ring_records": [
            rows.make_cpu_record(n, 0, captured_at=time) for n, time in ids_and_times
        ],
        "sessions": [
            rows.session(51, captured_at=time, login_time=time, host_name=str(n))
            for n, time in ids_and_times
        ],
        "ddl_messages": [
            rows.notice(n, time=time, SPID=51 + n % 2) for n, time in ids_and_times
        ],
        "event_log": [
            rows.error(n, time=time, stack=(f"{n:08x}", 0, -1))
            for n, time in ids_and_times
        ],
        "plan_cache": [
            rows.make_sql_batch(f"{n:08x}", f"SELECT {n}") for n, _ in ids_and_times
        ],
    }
    for table, records in tables.items():
        write_landing_file(source, table, records)


@pytest.mark.parametrize(
    "name",
    [
        "event_log_ingest",
        "ddl_audit_stream",
        "error_summary_stream",
        "cpu_load_stream",
        "counter_deltas_stream",
    ],
)
def test_incremental_batch_does_not_rescan_history(spark, tmp_path, name):
    def count_batch_input_rows(history_days: int) -> int:
        source = tmp_path / f"after-{history_days}"

        def run_stream():
            return discover_reports()[name](spark, str(source), str(source / "target"))

        for table in SCHEMAS:
            write_landing_file(source, table, [])
        for day in range(history_days):
            write_daily_data(source, day, ROWS_PER_DAY)
        run_stream()
        write_daily_data(source, history_days, 4)
        rows_read = count_input_rows(spark, source / "log", run_stream)
        assert_same_rows(run_stream(), run_reference_sql(source, name))
        return rows_read

    # Allow for the list of processed files, which grows by one row per day.
    assert 0 < count_batch_input_rows(12) <= count_batch_input_rows(2) + 10
