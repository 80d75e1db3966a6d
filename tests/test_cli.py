"""Test the CLI end to end, from argument parsing to printed or exported results."""

import pytest

from fleetpulse.cli import main
from fleetpulse.reports import discover_reports
from fleetpulse.sources.schemas import SCHEMAS
from tests import rows
from tests.support import write_landing_file


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory) -> str:
    landing_dir = tmp_path_factory.mktemp("landing")
    rows_by_table = {
        "event_log": [rows.error(1), rows.make_rpc_completed_event(2)],
        "captures": [rows.make_capture()],
        "processes": [rows.make_thread(51), rows.make_thread(52, loginame="night")],
        "requests": [rows.request(51)],
    }
    for table in SCHEMAS:
        write_landing_file(landing_dir, table, rows_by_table.get(table, []))
    return str(landing_dir)


def test_list_describes_every_report(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_reports()
    )


@pytest.mark.parametrize(
    ("command", "shown"),
    [
        ("report error_totals {source}", "captured_errors"),
        ("archive-errors {source} {target} --run-date 2024-03-10", "8134"),
        ("durations {source} {target}", "avg_duration_us"),
        ("deadlocks {source} {target} --count 5", "by_object"),
        ("activity {source} --include login=n% --columns loginame", "|   night|"),
        (
            "activity nowhere --definition --columns cpu%",
            "captured_at TIMESTAMP,cpu_time BIGINT",
        ),
        ("executing {source} --filter host web --blocking-only", "direct_waiters"),
        ("pressure {source} --focus memory", "grants"),
        ("health {source} --since 2024-03-10", "warn_unknown_architecture"),
        (
            "load-events {source}/event_log.parquet {target} --event-name rpc_completed",
            "accepted",
        ),
        ("import-xml {source}/*/*.xml {target}", "last_event_id"),
        (
            "load-view {source} {target} --view requests --paths {source}/requests.parquet",
            "requests_quarantine",
        ),
    ],
)
def test_commands_print_results(source, tmp_path, capsys, command, shown):
    main(command.format(source=source, target=tmp_path).split())
    assert shown in capsys.readouterr().out


def test_results_are_exported_and_tables_can_be_inspected(source, tmp_path, capsys):
    main(
        [
            "errors",
            source,
            f"{tmp_path}/tables",
            "--output",
            f"{tmp_path}/out",
            "--output-format",
            "csv",
        ]
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {
        "summary",
        "totals",
        "unreadable",
        "detail",
    }
    main(["tables", f"{tmp_path}/tables", "--compact"])
    assert "error_detail" in capsys.readouterr().out


def test_report_filters_stored_table_by_time_range(source, tmp_path, capsys):
    main(["load-events", f"{source}/event_log.parquet", str(tmp_path)])
    for since, has_rows in (
        ("2024-03-10", True),
        ("2024-03-10T13:00", False),
        ("2024-03-11", False),
    ):
        capsys.readouterr()
        main(
            [
                "report",
                "error_totals",
                "nowhere",
                "--stored",
                str(tmp_path),
                "--since",
                since,
            ]
        )
        assert ("db1" in capsys.readouterr().out) == has_rows


@pytest.mark.parametrize(
    "command",
    [
        "activity nowhere --include colour=red",
        "activity nowhere --include red",
        "executing nowhere --filter colour red",
        "inventory nowhere --databases 0",
        "report error_totals nowhere --target somewhere",
        "report error_totals nowhere --stored nowhere",
        "report cpu_load_stream nowhere --since 2024-03-10",
        "report no_such_report nowhere",
    ],
)
def test_invalid_options_exit_with_usage_error(spark, capsys, command):
    with pytest.raises(SystemExit, match="2"):
        main(command.split())
    assert "error:" in capsys.readouterr().err
