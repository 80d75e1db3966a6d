"""Branch and boundary tests for the health rules."""

import pytest

from fleetpulse.functions.facts import (
    MAX_MEMORY,
    MAX_PARALLELISM,
    MIN_MEMORY,
    REMOTE_ADMIN,
)
from fleetpulse.operators import health, ring
from fleetpulse.plans.health import run_health_checks
from tests import rows
from tests.support import collect_by_key, frame, values

X64 = {"Architecture": "X64"}
STANDARD = {"EditionID": "-1534726760"}
ENTERPRISE = {"EngineEdition": "3"}


def schedulers(*online_per_node: int, per_node: int | None = None) -> list[dict]:
    """Build scheduler rows with the given number of online CPUs per NUMA node, plus one hidden scheduler."""
    cpus = [
        (node, cpu < online)
        for node, online in enumerate(online_per_node)
        for cpu in range(per_node or online)
    ]
    return [
        {
            "scheduler_id": scheduler_id,
            "cpu_id": scheduler_id,
            "parent_node_id": node,
            "is_online": is_online,
        }
        for scheduler_id, (node, is_online) in [*enumerate(cpus), (255, (0, True))]
    ]


def assert_health_rule(
    rule, columns: list[str], cases: list[tuple[dict, object]]
) -> None:
    """Assert that ``rule`` produces the expected values in ``columns`` for each (capture kwargs, expected) case."""
    captures_df = frame(
        "captures",
        [
            rows.make_capture(server=str(n), **kwargs)
            for n, (kwargs, _) in enumerate(cases)
        ],
    )
    actual = collect_by_key(
        rule(health.extract_server_facts(captures_df)), "int(server)", *columns
    )
    assert [actual[n] for n in range(len(cases))] == [expected for _, expected in cases]


def test_affinity(spark):
    def capture_kwargs(online_per_node, low_mask=None, high_mask=None):
        return {
            "schedulers": schedulers(*online_per_node),
            "config": {"affinity mask": low_mask, "affinity64 mask": high_mask},
        }

    cases = [
        (capture_kwargs([4, 4], low_mask=0), "1111_1111"),
        (capture_kwargs([3, 2], low_mask=0b00110), "001_10"),
        (capture_kwargs([34], low_mask=-(2**31), high_mask=1), "011" + "0" * 31),
        (capture_kwargs([66], high_mask=1), "11" + "0" * 31 + "1" * 33),
        ({}, None),
    ]
    assert_health_rule(health.with_affinity, ["affinity"], cases)


def test_parallelism(spark):
    def capture_kwargs(maxdop, *online_per_node, major=15):
        return {
            "config": {MAX_PARALLELISM: maxdop},
            "schedulers": schedulers(*online_per_node),
            "major": major,
        }

    cases = [
        (capture_kwargs(18, 40, 40), (16, "ok")),
        (capture_kwargs(21, 40, 40), (16, "warn_not_recommended")),
        (capture_kwargs(15, 15, 15), (15, "ok")),
        (capture_kwargs(9, 16, 16), (8, "warn_not_recommended")),
        (capture_kwargs(9, 15, 15, major=12), (8, "warn_not_recommended")),
        (capture_kwargs(0, 8), (8, "ok")),
        (capture_kwargs(0, 9), (8, "warn_not_recommended")),
        (capture_kwargs(2, 4), (4, "warn_not_recommended")),
        (capture_kwargs(5, 4), (4, "warn_exceeds_cpus")),
        (capture_kwargs(None, 4), (4, "unknown")),
        (capture_kwargs(1), (None, "unknown")),
    ]
    assert_health_rule(
        health.check_parallelism,
        ["recommended_parallelism", "parallelism_verdict"],
        cases,
    )


def test_numa_affinity(spark):
    verdicts = {
        (1,): "not_applicable",
        (2, 2): "ok",
        (1, 0): "warn_single_cpu_node",
        (4, 0): "warn_empty_node",
    }
    cases = [
        ({"schedulers": schedulers(*online, per_node=4)}, verdict)
        for online, verdict in verdicts.items()
    ]
    assert_health_rule(health.check_numa_affinity, ["numa_verdict"], cases)


def test_memory_limits(spark):
    def capture_kwargs(max_mb, min_mb, **overrides):
        return {"config": {MAX_MEMORY: max_mb, MIN_MEMORY: min_mb}} | overrides

    cases = [
        (
            capture_kwargs(
                2147483647, 0, properties={"VirtualMachineType": "HYPERVISOR"}
            ),
            ("warn_default", "warn_unset_on_vm"),
        ),
        (
            capture_kwargs(16385, 0, properties={"IsClustered": "1"}),
            ("warn_above_ram", "info_unset_on_cluster"),
        ),
        (
            capture_kwargs(1411, 1411, properties={"EngineEdition": "4"}),
            ("warn_above_edition", "warn_equals_max"),
        ),
        (
            capture_kwargs(131073, 0, properties=STANDARD, ram_mb=200_000),
            ("warn_above_edition", "ok"),
        ),
        (
            capture_kwargs(16384, 16386, schedulers=schedulers(2, 2)),
            ("ok", "warn_foreign_memory"),
        ),
        (capture_kwargs(16384, 16385, schedulers=schedulers(2, 2)), ("ok", "ok")),
        (capture_kwargs(None, None), ("ok", "ok")),
    ]
    assert_health_rule(
        health.check_memory_limits, ["max_verdict", "min_verdict"], cases
    )


def test_memory_pressure(spark):
    def capture_kwargs(ram_mb, free_mb, **overrides):
        return {
            "ram_mb": ram_mb,
            "available_physical_memory_kb": free_mb * 1024,
        } | overrides

    cases = [
        (
            capture_kwargs(10_000, 599, committed_target_kb=2048),
            ("warn_low_share", "info_growing", 64),
        ),
        (
            capture_kwargs(10_000, 600, properties={"LowMemoryThreshold": "256"}),
            ("ok", "ok", 256),
        ),
        (
            capture_kwargs(2000, 192, committed_target_kb=1),
            ("warn_low_amount", "info_shrinking", 32),
        ),
        (
            capture_kwargs(0, 193, properties={"LowMemoryThreshold": "n/a"}),
            ("ok", "ok", 32),
        ),
    ]
    assert_health_rule(
        health.check_memory_pressure,
        ["free_verdict", "committed_verdict", "low_threshold_mb"],
        cases,
    )


def test_memory_sizing(spark):
    cases = [
        ({"properties": X64, "config": {MAX_MEMORY: 12800}}, (12800, "ok")),
        (
            {"properties": X64, "config": {MAX_MEMORY: 12801}},
            (12800, "warn_above_recommended"),
        ),
        (
            {
                "properties": {"Architecture": "X86"},
                "ram_mb": 2048,
                "max_workers_count": 255,
            },
            (1152.5, "ok"),
        ),
        ({"properties": {"Architecture": "IA64"}, "ram_mb": 2049}, (-818, "ok")),
        ({"properties": X64 | STANDARD, "ram_mb": 500_000}, (131072, "ok")),
        ({"properties": X64 | ENTERPRISE, "ram_mb": 500_000}, (494_880, "ok")),
        (
            {"properties": X64, "ram_mb": 32769, "config": {MAX_MEMORY: 99_999}},
            (None, "ok"),
        ),
        (
            {"properties": STANDARD, "ram_mb": 500_000},
            (None, "warn_unknown_architecture"),
        ),
    ]
    assert_health_rule(
        health.check_memory_sizing, ["recommended_mb", "sizing_verdict"], cases
    )


def test_platform(spark):
    old_os = X64 | {"OsVersion": "5.2"}
    new_os = X64 | {"OsVersion": "10.0"}
    locked_pages = {"properties": new_os, "major": 13, "locked_page_allocations_kb": 1}
    bare_metal = {
        "VirtualMachineType": "none",
        "HostPlatform": "Windows",
        "BIOSVendor": "hp",
    }
    cases = [
        ({"properties": old_os}, ("warn_not_locked", "not_applicable")),
        (
            {"properties": old_os | bare_metal, "sql_memory_model": 2},
            ("info_recommended", "ok"),
        ),
        (locked_pages | {"build": 3999}, ("info_locked", "not_applicable")),
        (
            locked_pages | {"build": 4000, "sql_memory_model": None},
            ("unknown", "not_applicable"),
        ),
        (
            {"properties": bare_metal | {"ProcessorNameString": "XEON cpu E5"}},
            ("ok", "warn_affected"),
        ),
        ({"properties": bare_metal | {"ProcessorNameString": "E5 Xeon"}}, ("ok", "ok")),
    ]
    assert_health_rule(
        health.check_platform, ["locked_pages_verdict", "firmware_verdict"], cases
    )


def test_ten_minute_cpu_slices_have_exclusive_upper_bound(fleet_of):
    load_by_age_ms = {
        -5: (10, 95),
        0: (11, 96),
        599_999: (11, "n/a"),
        600_000: (20, 30),
        7_200_000: (99, 1),
    }
    records = [
        rows.make_cpu_record(n, age_ms, *load)
        for n, (age_ms, load) in enumerate(load_by_age_ms.items())
    ]
    fleet = fleet_of(ring_records=records * 2, captures=[rows.make_capture()] * 2)
    slices_df = ring.build_dense_cpu_slices(
        ring.cpu_samples(fleet.ring_records, fleet.captures), fleet.captures
    )
    assert collect_by_key(
        slices_df, "slice_minutes", "samples", "server_pct", "idle_pct", "other_pct"
    ) == {
        10: (3, 10, 95, 0),
        20: (1, 20, 30, 50),
        **dict.fromkeys(range(30, 121, 10), (0, None, None, 0)),
    }


@pytest.mark.parametrize(
    ("idle", "verdict"), [(30, "ok"), (29, "warn_over_70"), (9, "warn_over_90")]
)
def test_findings_include_severity_and_metrics(fleet_of, idle, verdict):
    fleet = fleet_of(
        ring_records=[
            rows.make_cpu_record(1, 0, 5, 90),
            rows.make_cpu_record(2, 700_000, 5, idle),
        ],
        captures=[
            rows.make_capture(
                config={REMOTE_ADMIN: 0, MAX_MEMORY: 15000}, properties=X64
            )
        ],
    )
    results = values(run_health_checks(fleet).drop("server", "captured_at"))
    assert all(
        (severity == "ok") == (advice is None) for _, severity, *_, advice in results
    )
    findings = {name: rest for name, *rest, _problem, _advice in results}
    assert len(findings) == 11
    assert findings["cpu_load"][1:] == [verdict, 100 - idle, 70]
    assert findings["memory_sizing"] == [
        "warning",
        "warn_above_recommended",
        15000,
        12800,
    ]
    assert findings["remote_admin"] == ["info", "info_off", 0, 1]
    assert findings["parallelism"] == ["info", "unknown", None, None]
