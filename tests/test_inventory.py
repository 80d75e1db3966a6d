"""Tests for the inventory and pressure jobs, including scope filters and report sections."""

from decimal import Decimal

import pytest

from fleetpulse.operators import inventory, storage
from fleetpulse.plans.inventory import run_fleet_inventory
from fleetpulse.plans.pressure import run_pressure_report
from tests import rows
from tests.rows import NOON, at
from tests.support import collect_by_key, frame, values


def backup(
    backup_set_id: int, backup_type: str, database: str = "shop", **overrides
) -> dict:
    defaults = {
        "is_copy_only": False,
        "backup_start_date": at(hours=backup_set_id - 20),
    }
    return (
        defaults
        | {
            "backup_set_id": backup_set_id,
            "type": backup_type,
            "database_name": database,
        }
        | overrides
    )


def test_restore_chain_starts_at_latest_non_copy_only_full_backup(spark):
    backups = [
        backup(1, "L"),
        backup(2, "D", backup_size=131072),
        backup(3, "L", backup_size=131071),
        backup(4, "D", is_copy_only=True),
        backup(5, "L"),
        backup(6, "L", "logs only"),
    ]
    chain_df = storage.get_backups_since_full(
        frame("captures", [rows.make_capture(backups=backups)] * 2)
    )
    assert collect_by_key(chain_df, "backup_set_id", "backup_type", "size_mb") == {
        2: ("Database", Decimal("0.13")),
        3: ("Log", Decimal("0.12")),
        5: ("Log", None),
    }


def test_file_growth_filters_on_hour_boundaries_and_matches_names_case_insensitively(
    fleet_of,
):
    def make_growth_event(start_time, file_name="SHOP_data"):
        return {
            "event_class": 92,
            "database_id": 5,
            "file_name": file_name,
            "pages": 16,
            "start_time": start_time,
        }

    trace = [make_growth_event(at(hours=-71))] * 2 + [
        make_growth_event(at(hours=-71, seconds=-1)),
        make_growth_event(NOON, "gone"),
    ]
    files = [{"database_id": 5, "file_id": 1, "name": "Shop_Data"}]
    fleet = fleet_of(captures=[rows.make_capture(trace=trace, files=files)])
    events_df = storage.get_file_growth_events(fleet.captures, fleet.db_catalog)
    assert values(events_df, "file_name", "growth_kb", "start_time") == [
        ("Shop_Data", 256, at(hours=-71))
    ]


@pytest.fixture
def fleet(fleet_of):
    """Build a fleet with system (1), user (5), non-readable secondary (6), readable secondary (7) and offline (8) databases."""
    ids = (1, 5, 6, 7, 8)
    capture_fields = {
        "properties": {"IsHadrEnabled": "1"},
        "files": [{"database_id": n, "file_id": 1} for n in ids],
        "backups": [backup(n, "D", f"base{n}") for n in ids],
        "replicas": [
            {
                "database_id": 6,
                "replica_id": "a",
                "is_local": True,
                "role": 2,
                "secondary_role_allow_connections": 0,
            },
            {
                "database_id": 7,
                "replica_id": "a",
                "is_local": False,
                "role": 2,
                "secondary_role_allow_connections": 2,
            },
        ],
    }
    return fleet_of(
        captures=[
            rows.make_capture(captured_at=at(days=-1), **capture_fields),
            rows.make_capture(**capture_fields),
            rows.make_capture(captured_at=at(days=1), is_full=False),
        ],
        db_catalog=[
            {
                "server": "db1",
                "database_id": n,
                "name": f"base{n}",
                "state": 6 if n == 8 else 0,
            }
            for n in ids
        ],
    )


def test_only_readable_user_databases_are_eligible(fleet):
    captures_df = fleet.between(since=NOON).captures
    flagged_df = inventory.flag_eligible_databases(captures_df, fleet.db_catalog)
    assert collect_by_key(flagged_df, "database_id", "is_eligible") == {
        1: False,
        5: True,
        6: False,
        7: True,
        8: False,
    }
    assert set(
        values(
            inventory.flag_eligible_databases(captures_df, fleet.db_catalog, [7]),
            "database_id",
        )
    ) == {1, 7}


def test_local_only_excludes_remote_replicas(fleet):
    local_replicas_df = inventory.get_replica_health(
        fleet.captures, fleet.db_catalog, local_only=True
    )
    assert set(values(local_replicas_df, "database_id")) == {6}


def test_inventory_uses_latest_full_capture_and_applies_scope(fleet):
    sections = run_fleet_inventory(fleet, database_ids=[7])
    assert values(
        sections.pop("servers"), "captured_at", "major", "uptime_minutes"
    ) == [(NOON, 15, 1440)]
    assert collect_by_key(sections.pop("files"), "database_id", "captured_at") == {
        1: NOON,
        7: NOON,
    }
    assert set(values(sections.pop("backups"), "database_name")) == {"base1", "base7"}
    assert values(sections.pop("replicas"), "database_id") == [7]
    assert {
        name: section.count() for name, section in sections.items()
    } == dict.fromkeys(
        (
            "settings",
            "databases",
            "volumes",
            "growth",
            "linked_servers",
            "pools",
            "triggers",
            "features",
        ),
        0,
    )


@pytest.mark.parametrize("scope", ["5,6", [5, "six"], [], [0], [True], 5])
def test_rejects_invalid_scope_before_reading_tables(scope):
    with pytest.raises(ValueError, match="scope"):
        run_fleet_inventory(None, scope)


def test_pressure_report_focus_selects_sections(fleet):
    common_sections = {"summary", "admin_users"}
    memory_sections = {"semaphores", "grants"}
    cpu_sections = {"threads", "threadpool_waits", "requests"}
    assert (
        run_pressure_report(fleet, "memory").keys() == common_sections | memory_sections
    )
    assert run_pressure_report(fleet, "cpu").keys() == common_sections | cpu_sections
    assert (
        run_pressure_report(fleet).keys()
        == common_sections | memory_sections | cpu_sections
    )
    with pytest.raises(ValueError, match="focus"):
        run_pressure_report(fleet, "disk")
