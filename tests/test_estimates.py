"""Tests that validate sketches and ML models against exact results, brute-force search and held-out data."""

import itertools
import math
import random
from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import fmean, median

import numpy as np
import pytest

from fleetpulse.models.cpu_rhythm import forecast_cpu
from fleetpulse.models.message_templates import count_by_template
from fleetpulse.models.slow_calls import flag_slow_calls
from fleetpulse.models.wait_clusters import cluster_servers, build_wait_profiles
from fleetpulse.operators.completions import duration_percentiles
from fleetpulse.operators.errors import error_reach
from fleetpulse.operators.plan_cache import triage_top_queries
from fleetpulse.plans import errors, workload
from tests import rows
from tests.rows import NOON, at
from tests.support import (
    collect_by_key,
    run_reference_sql,
    frame,
    collect_records,
    values,
)

CALLS_SCHEMA = """event_id BIGINT, server STRING, event_time TIMESTAMP, duration BIGINT, cpu_time BIGINT,
           logical_reads BIGINT, event_name STRING, object_name STRING"""
CPU_SAMPLES_SCHEMA = "server STRING, event_time TIMESTAMP, server_pct BIGINT"


def test_percentiles_are_observed_durations_within_rank_tolerance(spark):
    rng = random.Random(8)
    sizes = {None: 40_000, "rare": 1}
    groups = {
        name: sorted(int(rng.lognormvariate(9, 2)) for _ in range(n))
        for name, n in sizes.items()
    }
    calls = [
        ("db1", name, duration)
        for name, durations in groups.items()
        for duration in durations
    ]
    result_df = duration_percentiles(
        frame("server STRING, object_name STRING, duration BIGINT", calls).repartition(
            7
        )
    )
    assert collect_by_key(result_df, "object_name", "executions") == sizes
    for _, name, n, *estimates in values(result_df):
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            ranks = range(
                bisect_left(groups[name], estimate) + 1,
                bisect_right(groups[name], estimate) + 1,
            )
            assert min(abs(rank - quantile * n) for rank in ranks) <= 0.001 * n + 1


def test_error_reach_approximates_daily_and_overall_distinct_counts(spark):
    error_rows = [
        (208, at(days=n % 2), f"host{n % 7001}", f"call{n}", "accepted")
        for n in range(40_000)
    ]
    error_rows += [
        (547, NOON, None, "call", "accepted"),
        (None, NOON, "host", "call", "accepted"),
    ]
    schema = "error_number BIGINT, event_time TIMESTAMP, host_name STRING, activity_guid STRING, outcome STRING"
    actual = values(
        error_reach(frame(schema, error_rows)).orderBy("error_number", "event_date")
    )
    assert [row[:3] for row in actual] == [
        (208, None, 40_000),
        (208, NOON.date(), 20_000),
        (208, at(days=1).date(), 20_000),
        (547, None, 1),
        (547, NOON.date(), 1),
    ]
    exact_counts = [(7001, 40_000), (7001, 20_000), (7001, 20_000), (0, 1), (0, 1)]
    assert [row[3:] for row in actual] == [
        pytest.approx(counts, rel=0.03) for counts in exact_counts
    ]


def test_cpu_forecast_learns_per_server_seasonality_without_leakage(spark):
    rng, cutoff = random.Random(9), at(days=10)
    load_patterns = {
        "wave": lambda hour: 50 + 30 * math.sin(hour / 24 * 2 * math.pi),
        "nightly job": lambda hour: 90 if hour % 24 in (14, 15) else 10,
    }
    samples = [
        (
            server,
            at(hours=hour, minutes=minute),
            round(load_fn(hour) + rng.uniform(-8, 8)),
        )
        for server, load_fn in load_patterns.items()
        for hour in range(24 * 11)
        for minute in range(60)
        if server != "wave" or hour >= 240 or hour % 4 == 0
    ]
    samples += [
        ("new", cutoff, 99),
        ("new", cutoff, 99),
        ("new", at(days=10, minutes=1), None),
    ]
    forecast = collect_records(
        forecast_cpu(frame(CPU_SAMPLES_SCHEMA, samples), cutoff).orderBy(
            "server", "hour_start"
        )
    )
    for server in load_patterns:
        training_mean = fmean(
            load for name, time, load in samples if name == server and time < cutoff
        )
        hourly_rows = [row for row in forecast if row["server"] == server]
        mae = fmean(
            abs(row["actual_pct"] - row["predicted_pct"]) for row in hourly_rows
        )
        assert mae < 0.5 * fmean(
            abs(row["actual_pct"] - training_mean) for row in hourly_rows
        )
    assert (forecast[0]["server"], forecast[0]["samples"]) == (
        "new",
        1,
    ) and 0 < forecast[0]["predicted_pct"] < 50

    perturbed = [
        (server, time, 0 if time >= cutoff else load)
        for server, time, load in reversed(samples)
    ]
    rerun_df = forecast_cpu(
        frame(CPU_SAMPLES_SCHEMA, perturbed).repartition(3), cutoff
    ).orderBy("server", "hour_start")
    assert values(rerun_df, "predicted_pct") == [
        row["predicted_pct"] for row in forecast
    ]


def test_models_handle_empty_training_data(spark):
    assert values(
        forecast_cpu(frame(CPU_SAMPLES_SCHEMA, [("db1", NOON, 7)]), NOON),
        "predicted_pct",
    ) == [50]
    assert values(
        flag_slow_calls(frame(CALLS_SCHEMA, [(1, "db1", NOON, 5)]), NOON),
        "expected_us",
        "is_slow",
    ) == [(1, False)]
    assert (
        cluster_servers(
            build_wait_profiles(frame("server STRING, wait_type STRING", []))
        ).count()
        == 0
    )


def test_flags_stalled_calls_but_not_resource_intensive_calls(spark):
    rng, calls = random.Random(10), []
    for n in range(4000):
        server = rng.choice(["quick", "sluggish"])
        cpu = int(rng.lognormvariate(9, 2)) + 1
        duration = (
            cpu
            * (8 if server == "sluggish" else 1)
            * rng.uniform(1, 2)
            * (100 if n % 50 == 0 else 1)
        )
        calls.append(
            (
                n,
                server,
                at(seconds=n - 3000),
                int(duration),
                None if n % 7 == 1 else cpu,
                cpu // 3,
            )
        )
    calls += [
        (4001, "unseen", NOON, 1, None, None),
        (4002, "quick", NOON, 0, 5, 5),
        (4003, "quick", NOON, 1, -9, -9),
    ]
    actual = collect_by_key(
        flag_slow_calls(frame(CALLS_SCHEMA, calls), NOON),
        "event_id",
        "expected_us",
        "is_slow",
    )
    assert actual.keys() == {*range(3000, 4000), 4001, 4003}
    assert {n for n, (_, is_slow) in actual.items() if is_slow} == set(
        range(3000, 4000, 50)
    )

    perturbed = [
        (*call[:3], 777 if call[2] >= NOON and call[3] else call[3], *call[4:])
        for call in reversed(calls)
    ]
    rerun = collect_by_key(
        flag_slow_calls(frame(CALLS_SCHEMA, perturbed).repartition(3), NOON),
        "event_id",
        "expected_us",
    )
    assert rerun == {n: estimate for n, (estimate, _) in actual.items()}


def test_duration_model_outperforms_median_baseline_on_held_out_calls(
    spark, sample_source
):
    calls = [
        call
        for call in run_reference_sql(sample_source, "completion_events").to_pylist()
        if (call["duration"] or 0) > 0
    ]
    baseline = median(
        call["duration"]
        for call in calls
        if call["event_time"] < workload.TRAINING_CUTOFF
    )
    predictions = values(
        workload.slow_call_detection(spark, sample_source), "duration", "expected_us"
    )
    assert len(predictions) == sum(
        call["event_time"] >= workload.TRAINING_CUTOFF for call in calls
    )
    log_mae = fmean(
        abs(math.log(duration / estimate)) for duration, estimate in predictions
    )
    assert log_mae < 0.2 * fmean(
        abs(math.log(duration / baseline)) for duration, _ in predictions
    )


def collect_server_clusters(wait_counts: np.ndarray) -> list[dict]:
    waits = [
        (f"db{server}", f"W{wait_type}")
        for (server, wait_type), n in np.ndenumerate(wait_counts)
        for _ in range(n)
    ]
    profiles = build_wait_profiles(
        frame("server STRING, wait_type STRING", [*waits, ("idle", None)])
    )
    return collect_records(cluster_servers(profiles).orderBy("server"))


def test_wait_cluster_inertia_matches_brute_force_optimum(spark):
    wait_counts = np.random.default_rng(11).integers(1, 30, size=(8, 3))
    shares = wait_counts / wait_counts.sum(axis=1, keepdims=True)

    def centroid_distances(labels) -> np.ndarray:
        same_cluster = np.equal.outer(labels, labels)
        return np.linalg.norm(
            shares - same_cluster @ shares / same_cluster.sum(axis=1, keepdims=True),
            axis=1,
        )

    assignments = collect_server_clusters(wait_counts)
    labels = [row["cluster_id"] for row in assignments]
    assert list(dict.fromkeys(labels)) == [0, 1, 2, 3]
    assert [row["distance"] for row in assignments] == pytest.approx(
        centroid_distances(labels), abs=1e-12
    )
    min_inertia = min(
        (centroid_distances((0, *rest)) ** 2).sum()
        for rest in itertools.product(range(4), repeat=7)
    )
    assert (centroid_distances(labels) ** 2).sum() == pytest.approx(min_inertia)


def test_identical_profiles_share_a_cluster_and_limit_cluster_count(spark):
    assignments = collect_server_clusters(np.array([[0, 5], [1, 1], [3, 3], [0, 1]]))
    assert [
        (row["cluster_id"], row["top_wait_type"], row["waits"]) for row in assignments
    ] == [
        (0, "W1", 5),
        (1, "W0", 2),
        (1, "W0", 6),
        (0, "W1", 1),
    ]


def test_extracts_templates_from_error_messages(spark):
    names = ["orders", "stock", "order lines", "tariffs", "zones", "carriers", "Größen"]
    error_rows = [
        (50001, f"Table {a} was archived by job {b} today.")
        for a in names
        for b in names
    ]
    error_rows += [
        (50001, "Sign-in was refused."),
        (50001, "sign-in was  refused. "),
        (50001, "Quota hit."),
        (1, None),
    ]
    error_rows += [
        (n % 2 or None, f"Key ({n}) isn't in 'dbo.{name}' at 0x1F{n}.")
        for n, name in enumerate(names)
    ]
    error_rows += [
        (50001, "Table stock was archived by job zones today. Please call support.")
    ]
    error_rows += [(9, "Retry: " + "step failed; " * n) for n in (5, 5000)]
    schema = "error_number BIGINT, message STRING, event_time TIMESTAMP"
    assert set(
        values(
            count_by_template(frame(schema, error_rows)),
            "error_number",
            "template",
            "errors",
        )
    ) == {
        (50001, "Table <*> was archived by job <*> today.", 49),
        (50001, "Table stock was archived by job zones today. Please call support.", 1),
        (50001, "Sign-in was refused.", 2),
        (50001, "Quota hit.", 1),
        (1, "Key (<*>) isn't in <*> at <*>.", 3),
        (None, "Key (<*>) isn't in <*> at <*>.", 4),
        (9, "Retry: step failed; ...", 2),
        (1, None, 1),
    }


def test_template_counts_reconcile_with_error_counts(spark, sample_source):
    error_events = run_reference_sql(sample_source, "error_events")
    templates = collect_records(errors.error_message_templates(spark, sample_source))
    counts_by_number = sum(
        (Counter({row["error_number"]: row["errors"]}) for row in templates), Counter()
    )
    assert counts_by_number == Counter(error_events["error_number"].to_pylist())
    assert (
        len({row["template"] for row in templates})
        < len(error_events["message"].unique()) / 10
    )


def test_triage_ranks_queries_by_cost_and_reports_findings(fleet_of):
    plans = []

    def make_batch(
        handle: str,
        operator: str | None,
        *runs: tuple[int, int],
        kind: str = "query",
        inner_xml: str = "",
    ) -> dict:
        plan = f'<ShowPlanXML><RelOp PhysicalOp="{operator}" EstimateRows="5e4">{inner_xml}</RelOp></ShowPlanXML>'
        entries = [
            {
                "plan_handle": f"p{n}",
                "statement_start_offset": 0,
                "statement_end_offset": -1,
                "kind": kind,
                "cached_time": at(hours=n),
                "execution_count": count,
                "total_elapsed_time": elapsed,
                "total_worker_time": elapsed,
                "last_execution_time": at(hours=n, minutes=1),
            }
            for n, (count, elapsed) in enumerate(runs)
        ]
        plans.extend(
            rows.make_full_plan(len(plans), plan, handle, entry["plan_handle"])
            for entry in entries
            if operator
        )
        return rows.make_sql_batch(handle, f"SELECT {handle}", stats=entries)

    fleet = fleet_of(
        plan_cache=[
            make_batch("scan", "Table Scan", (2, 900)),
            make_batch("worse", "Nested Loops", (1, 10), (1, 800)),
            make_batch(
                "fine",
                "Index Seek",
                (5, 700),
                inner_xml='<Warnings NoJoinPredicate="0" Text="&lt;MissingIndex"/>',
            ),
            make_batch("lost", None, (3, 600)),
            make_batch("unused", "Sort", (0, 5000)),
            make_batch("whole", "Sort", (1, 5000), kind="procedure"),
            make_batch(
                "often",
                "Index Seek",
                (600, 500),
                inner_xml='<Warnings NoJoinPredicate="true"/><MissingIndex/>',
            ),
            make_batch("torn", "Sort", (599, 400), inner_xml="<"),
            make_batch("cheap", "Sort", (1, 300)),
        ],
        query_plans=plans,
    )
    tables = fleet.plan_cache, fleet.query_plans, fleet.db_catalog
    top_queries_df = triage_top_queries(*tables, top=6).orderBy("rank")
    assert values(top_queries_df, "statement", "findings", "faster_plan_handle") == [
        ("SELECT scan", "table_scan", None),
        ("SELECT worse", "regressed_plan, large_loop_join", "p0"),
        ("SELECT fine", "none", None),
        ("SELECT lost", "plan_not_cached", None),
        ("SELECT often", "missing_join_predicate, missing_index, very_frequent", None),
        ("SELECT torn", "plan_unreadable", None),
    ]
    assert values(
        triage_top_queries(*tables, top=1, cost="executions"), "sql_handle"
    ) == ["often"]
