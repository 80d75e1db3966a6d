"""Check that large reports run each expensive step once and join wide text columns last."""

import re

import pytest

from fleetpulse.reports import discover_reports
from tests.support import (
    executed_plans,
    get_physical_plan,
    settings,
    get_shuffled_columns,
)

CACHED_TEXT_COLUMNS = {
    "text",
    "_blocks",
    "statement",
    "blocker_statement",
    "plans",
    "query_plan",
    "statement_plan",
    "cached_statement_plan",
    "cached_batch_plan",
}


def get_report_plans(spark, source: str, report_name: str) -> list:
    """Return every physical plan that a report executes, with automatic broadcast joins disabled."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), executed_plans() as plans:
        plans.append(get_physical_plan(discover_reports()[report_name](spark, source)))
    return plans


@pytest.mark.parametrize(
    ("name", "is_sorted"),
    [
        ("executing_requests_report", True),
        ("request_diagnostics_report", True),
        ("request_plans", False),
    ],
)
def test_only_final_sort_shuffles_requests_with_cached_text(
    spark, sample_source, name, is_sorted
):
    shuffles = [
        columns
        for plan in get_report_plans(spark, sample_source, name)
        for columns in get_shuffled_columns(plan)
    ]
    assert (
        sum(
            "captured_at" in columns and bool(columns & CACHED_TEXT_COLUMNS)
            for columns in shuffles
        )
        == is_sorted
    )
