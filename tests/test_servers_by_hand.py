"""Test the server thread, memory and inventory reports against hand-computed results."""

from collections import Counter

import pytest

from fleetpulse.plans import inventory, pressure
from tests import rows
from tests.rows import CAPTURE_KEY, at, entries
from tests.support import values

MB = 1024 * 1024
MASTER_DATABASE = rows.SHOP_DATABASE | {"database_id": 1, "name": "master"}
OFFLINE = {"server": "db1", "database_id": 6, "name": "offline", "state": 6}
MEMORY_RECORD_XML = """<MemoryRecord><MemoryUtilization>97</MemoryUtilization><TotalPhysicalMemory>4096</TotalPhysicalMemory>
    <AvailablePhysicalMemory>2047</AvailablePhysicalMemory><TotalPageFile>n/a</TotalPageFile>
    <AvailableVirtualAddressSpace>3072</AvailableVirtualAddressSpace></MemoryRecord>"""


@pytest.fixture
def check(spark, fleet_of):
    """Return a helper that runs a report on a duplicated capture and checks its rows, ignoring server and time."""

    def assert_report_rows(
        report, capture: dict, *expected: tuple, **tables: list[dict]
    ) -> None:
        fleet = fleet_of(
            **{
                "captures": [capture] * 2,
                "db_catalog": [MASTER_DATABASE, rows.SHOP_DATABASE, OFFLINE],
            }
            | tables
        )
        assert Counter(row[2:] for row in values(report(spark, fleet))) == Counter(
            expected
        )

    return assert_report_rows


def make_ring_buffer_records(buffer_type: str, body: str) -> list[dict]:
    """Build ring buffer records dated two seconds before the capture.

    Returns a valid record, its duplicate, a record with no matching capture and a synthetic truncated record.
    """
    record = CAPTURE_KEY | {
        "ring_buffer_type": buffer_type,
        "ticks": 9_998_000,
        "record": f"<Record id='1'>{body}{MEMORY_RECORD_XML}</Record>",
    }
    return [
        record,
        record,
        record | {"server": "db2"},
        record | {"record": record["record"][:-4]},
    ]


def test_thread_pressure_counts_only_visible_online_schedulers(check):
    schedulers = entries(
        "scheduler_id status active_workers_count runnable_tasks_count work_queue_count current_workers_count",
        (0, "VISIBLE ONLINE", 300, 1, None, 310),
        (1, "VISIBLE ONLINE", 220, None, None, 230),
        (2, "HIDDEN ONLINE", 9, 9, 9, 9),
    )
    check(
        pressure.thread_pressure,
        rows.make_capture(schedulers=schedulers),
        (512, 520, -8, 1, None, 540),
    )
    check(
        pressure.thread_pressure,
        rows.make_capture(),
        (512, None, None, None, None, None),
    )


def test_semaphore_pressure_uses_default_pool(check):
    semaphores = entries(
        "pool_id semaphore_id target_kb granted_kb waiter_count",
        (1, 0, 9),
        (2, 1, 9),
        (2, 0, 1536, 256, 3),
    )
    expected = (1.5, None, None, None, 0.25, None, None, 3, None, None)
    check(
        pressure.semaphore_pressure, rows.make_capture(semaphores=semaphores), expected
    )


def test_latest_cpu_sample_uses_highest_record_id(check):
    records = [
        rows.make_cpu_record(9, 0),
        rows.make_cpu_record(10, 60_000, 20, 65),
        rows.make_cpu_record(11, 0, server="db2"),
    ]
    check(
        pressure.latest_cpu_sample,
        rows.make_capture(),
        (10, 35, 20),
        ring_records=records * 2,
    )


def test_memory_notifications(check):
    records = make_ring_buffer_records(
        "RING_BUFFER_RESOURCE_MONITOR",
        "<ResourceMonitor><Notification>LOW</Notification></ResourceMonitor>",
    )
    expected = (at(seconds=-2), "LOW", 4, 1, 3, None, None)
    check(
        pressure.memory_notifications,
        rows.make_capture(),
        expected,
        ring_records=records + make_ring_buffer_records("RING_BUFFER_OOM", ""),
    )


def test_oom_events_include_pool_name(check):
    bodies = (
        "<OOM><Action>FAIL</Action><Resources> </Resources><Pool>2</Pool></OOM>",
        "<OOM><Pool>3</Pool></OOM>",
    )
    check(
        pressure.oom_events,
        rows.make_capture(pools=entries("pool_id name", (2, "default"))),
        (at(seconds=-2), "FAIL", None, None, 2, "default", 97, 4, 1, 3, None, None),
        (at(seconds=-2), None, None, None, 3, None, 97, 4, 1, 3, None, None),
        ring_records=[
            record
            for body in bodies
            for record in make_ring_buffer_records("RING_BUFFER_OOM", body)
        ],
    )


def test_buffer_pool_usage_deduplicates_pages_per_file(check):
    pages = entries(
        "database_id file_id page_id row_count free_space_in_bytes read_microsec",
        *(
            (5, file_id, page_id, 3, None, page_id % 2)
            for file_id in (1, 2)
            for page_id in range(64)
        ),
        (5, 1, 0, 128, None, 500),
        (5, None, 7, 999, 999, 999),
        (32767, 1, 0, None, 10),
    )
    check(
        pressure.buffer_pool_usage,
        rows.make_capture(),
        (5, None, None, "shop", 128, 1, 4, None, 4),
        (32767, None, None, "ResourceDB", 1, 0, None, 10, None),
        buffer_pages=[CAPTURE_KEY | page for page in pages] * 2,
    )


def test_unlisted_clerks_are_grouped_as_others_excluding_mapped_memory(check):
    clerks = entries(
        "type pages_kb virtual_memory_committed_kb shared_memory_committed_kb awe_allocated_kb",
        *[("MEMORYCLERK_XTP", 1, 10, 100, 1000)] * 2,
        ("memoryclerk_xtp", 1, 10, None, 1000),
        ("MEMORYCLERK_NEW", 5),
        (None, 7),
    )
    check(
        pressure.memory_clerk_usage,
        rows.make_capture(clerks=clerks),
        ("MEMORYCLERK_XTP", 2222),
        ("Others", 16),
    )


def test_cache_clock_activity_aggregates_active_hands_of_matching_caches(check):
    caches = entries(
        "cache_address name type pages_kb entries_count",
        *((address, "Plans", "SQLCP", 64, None) for address in "ab"),
    )
    clock_hands = entries(
        "cache_address clock_hand rounds_count removed_all_rounds_count last_tick_time",
        ("a", "EXTERNAL", 1, 7, 9_999_000),
        ("b", "EXTERNAL", 2, None, 9_999_000),
        ("a", "INTERNAL", 0, 9, 9_999_000),
        ("gone", "EXTERNAL", 5, 9, 9_999_000),
    )
    expected = (
        "Plans",
        "SQLCP",
        "EXTERNAL",
        None,
        64,
        None,
        at(seconds=-1),
        3,
        7,
        None,
        128,
        None,
    )
    check(
        pressure.cache_clock_activity,
        rows.make_capture(caches=caches, clock_hands=clock_hands),
        expected,
    )


def test_in_memory_totals_are_summed_before_rounding(check):
    consumers = entries(
        "consumer_id database_id object_id allocated_bytes",
        (1, 5, 10, 2 * MB - 1),
        (2, 5, 77, None),
        (3, 5, 0, 1),
    )
    table_memory = entries(
        "database_id object_id table_allocated_kb index_allocated_kb table_used_kb",
        (5, 10, 8, 4),
        (5, 11, None, 1),
        (1, 10, 9),
    )
    check(
        pressure.in_memory_usage,
        rows.make_capture(memory_consumers=consumers, table_memory=table_memory),
        ("consumer", 1, "orders", 1, None, "MB"),
        ("consumer", 2, None, None, None, "MB"),
        ("total", None, None, 2, None, "MB"),
        ("database", 5, "shop", 13, None, "KB"),
    )


def test_database_inventory_requires_log_size_and_rounds_log_usage_half_up(check):
    size_counter = "Log File(s) Size (KB)"
    used_counter = "Log File(s) Used Size (KB)"
    capture = rows.make_capture(
        counters=entries(
            "counter_name instance_name cntr_value",
            *(
                (size_counter, name, kb)
                for name, kb in (
                    ("shop", 8192),
                    ("master", 1023),
                    ("offline", 0),
                    ("OFFLINE", 5),
                )
            ),
            (used_counter, "shop", 1024),
        ),
        files=entries(
            "database_id file_id type_desc size",
            (5, 1, "ROWS", 100),
            (5, 2, "ROWS", 28),
            (5, 3, "LOG", 999),
        ),
        version_store=entries("database_id reserved_space_kb", (5, 2048)),
    )
    check(
        inventory.database_inventory,
        capture,
        (5, "shop", "FULL", 1, 0, 8, 1, 13, 2, True),
        (1, "master", None, None, 0, 0, None, None, 0, False),
        db_catalog=[
            MASTER_DATABASE,
            OFFLINE,
            rows.SHOP_DATABASE | {"recovery_model": "FULL", "target_recovery_time": 60},
        ],
    )


def test_volumes_are_ranked_by_least_free_space(check):
    volumes = [
        ("e:", 9 * MB, MB),
        ("e:", 9 * MB, MB + 5),
        ("F:", 4 * MB, MB),
        ("e:", 9 * MB, 2 * MB),
        ("z:",),
        (None, 1, 1),
    ]
    capture = rows.make_capture(
        files=entries(
            "volume_mount_point volume_total_bytes volume_available_bytes", *volumes
        )
    )
    check(
        inventory.volume_space,
        capture,
        (1, "z:", None, None),
        (2, "F:", 4, 1),
        (3, "e:", 9, 1),
        (4, "e:", 9, 2),
    )


def test_linked_server_logins(check):
    capture = rows.make_capture(
        linked_servers=entries(
            "link_id name is_linked",
            (0, "self", False),
            (1, "far", True),
            (2, "unused", True),
        ),
        linked_logins=entries(
            "link_id local_principal_id remote_name",
            (0, 0),
            (1, 0),
            (1, 3, "guest"),
            (1, 4),
            (7, 0),
        ),
    )
    check(
        inventory.linked_server_logins,
        capture,
        (1, 0, "far", None, None, None, "local or wildcard", None, None),
        (1, 3, "far", None, None, None, "clerk", None, "guest"),
        (1, 4, "far", None, None, None, None, None, None),
    )


def test_resource_pool_usage_keeps_pools_without_workload_groups(check):
    capture = rows.make_capture(
        pools=entries(
            "pool_id name max_cpu_percent scheduler_mask total_cpu_usage_ms",
            (1, "idle"),
            (2, "main", 80, 15, 900),
        ),
        workload_groups=entries(
            "group_id pool_id name total_cpu_usage_ms",
            (5, 2, "web", 700),
            (6, 2, "etl"),
            (7, 9, "lost"),
        ),
    )
    check(
        inventory.resource_pool_usage,
        capture,
        (1, None, "idle", *[None] * 10),
        (2, 5, "main", 80, None, None, 15, 900, "web", None, None, None, 700),
        (2, 6, "main", 80, None, None, 15, 900, "etl", None, None, None, None),
    )


@pytest.mark.parametrize(
    ("build", "bound_to_edition"), [(3999, [(5, "Always_On", "shop")]), (4000, [])]
)
def test_feature_usage_combines_four_sources(check, build, bound_to_edition):
    capture = rows.make_capture(
        13,
        build,
        properties={"IsHadrEnabled": "1"},
        features=entries(
            "database_id feature_name",
            (5, "Compression"),
            (5, "Compression"),
            (5, None),
            (1, "Masking"),
        ),
        replicas=entries("database_id replica_id is_local role", (5, "r", True, 1)),
        files=entries(
            "database_id file_id type_desc", (5, 1, "FILESTREAM"), (2, 1, "FILESTREAM")
        ),
    )
    check(
        inventory.feature_usage,
        capture,
        (5, "Compression", "shop"),
        (5, "Filestream", "shop"),
        (6, "DB_Snapshot", "offline"),
        *bound_to_edition,
        db_catalog=[
            MASTER_DATABASE,
            rows.SHOP_DATABASE,
            OFFLINE | {"source_database_id": 5},
            MASTER_DATABASE | {"database_id": 2},
        ],
    )


def test_trigger_inventory_lists_enabled_server_triggers_and_eligible_table_triggers(
    check,
):
    triggers = entries(
        "database_id trigger_id name parent_id is_disabled is_instead_of is_shipped",
        (0, 1, "logon", None, False, None, False),
        (0, 2, "off", None, True, None, False),
        (5, 3, "guard", 10, True, True, False),
        (5, 4, "audit", 10, False, None, False),
        (5, 5, "shipped", 10, False, False, True),
        (5, 6, "on a procedure", 11, False, False, False),
        (1, 7, "in a system database", 10, False, False, False),
    )
    check(
        inventory.trigger_inventory,
        rows.make_capture(triggers=triggers),
        (0, 1, "server", "logon", None, None, None, None, False),
        (5, 3, "table", "guard", "shop", "dbo", "orders", "INSTEAD_OF", True),
        (5, 4, "table", "audit", "shop", "dbo", "orders", "AFTER", False),
    )
