"""Test that reports on bucketed views match those on unbucketed files, without shuffling the views."""

import pytest

from fleetpulse import Telemetry
from fleetpulse.cli import main
from fleetpulse.reports import discover_reports
from fleetpulse.sources.buckets import BUCKETED_JOIN_CONF, save_bucketed
from tests.rows import at
from tests.support import assert_same_rows, run_reference_sql, settings


@pytest.fixture(scope="module")
def bucketed(spark, sample_source, tmp_path_factory) -> Telemetry:
    """Save the sample telemetry as bucketed tables in two overlapping loads."""
    spark.sql(
        f"CREATE DATABASE bucketed LOCATION '{tmp_path_factory.mktemp('bucketed')}'"
    )
    fleet = Telemetry.open(spark, sample_source)
    save_bucketed(fleet.between(until=at(days=5)), "bucketed", buckets=2)
    main(
        [
            "bucket-views",
            sample_source,
            "bucketed",
            "--buckets",
            "2",
            "--since",
            at().isoformat(),
        ]
    )
    return fleet.with_database("bucketed")


@pytest.mark.parametrize("name", ["waiter_blocker_report", "tempdb_usage"])
def test_bucketed_reports_match_reference_sql(spark, bucketed, sample_source, name):
    with settings(spark, BUCKETED_JOIN_CONF):
        assert_same_rows(
            discover_reports()[name](spark, bucketed),
            run_reference_sql(sample_source, name),
        )


def test_sessions_requests_and_tasks_join_without_shuffle(spark, bucketed):
    with settings(
        spark, BUCKETED_JOIN_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        report_df = discover_reports()["tempdb_usage"](
            spark, bucketed.between(since=at())
        )
        plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
    assert "PartitionFilters: []" not in plan


def test_unknown_database_is_rejected(spark):
    with pytest.raises(ValueError, match="no database"):
        Telemetry.empty(spark).with_database("nowhere")
