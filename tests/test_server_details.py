"""Test the cluster, memory node, log reuse wait, backup exposure and open findings reports on handwritten captures."""

from itertools import groupby

from fleetpulse.plans import health, inventory
from tests import rows
from tests.rows import CAPTURE_KEY, NOON, at
from tests.support import collect_by_key, run_reference_sql, collect_records, values


def test_cluster_report_joins_networks_to_members_and_returns_all_sections(fleet_of):
    fields = ("member_name", "subnet_ip", "subnet_mask", "is_public")
    networks = [
        ("a", "10.2", "16", True),
        ("A", "10.2", "16", False),
        ("A", "10.1", None, None),
        ("A", None, "8", True),
    ]
    details = CAPTURE_KEY | {
        "hadr_manager_status": 1,
        "cluster_nodes": [{"node_name": "A", "state": "up"}],
        "shared_drives": [{"drive_name": "S"}],
        "cluster_members": [{"member_name": "A"}, {"member_name": "B"}],
        "cluster_networks": [
            dict(zip(fields, network))
            for network in [*networks, ("gone", "10.9", "8", True)]
        ],
    }
    flags = {"IsClustered": "1", "IsHadrEnabled": "1"}
    fleet = fleet_of(
        captures=[
            rows.make_capture(properties=flags),
            rows.make_capture(
                10, properties=flags | {"IsClustered": "0"}, server="old"
            ),
        ],
        server_details=[
            details,
            details,
            details | {"server": "old"},
            details | {"server": "uncaptured"},
        ],
    )
    sections = inventory.run_cluster_report(fleet)
    assert sorted(
        values(sections["members"], "kind", "member_name", "subnets", "public_subnets")
    ) == [
        ("member", "A", "10.1,10.2/16", "10.2/16"),
        ("member", "B", "", ""),
        ("node", "A", None, None),
    ]
    assert collect_by_key(
        sections["status"],
        "server",
        "is_clustered",
        "has_availability_groups",
        "manager_status",
    ) == {
        "db1": (True, True, "running"),
        "old": (False, False, None),
    }
    assert values(sections["shared_drives"], "server", "drive_name") == [("db1", "S")]
    assert "gone" in values(sections["networks"], "member_name")


def test_memory_nodes_are_counted_only_on_multi_node_servers(fleet_of):
    def make_schedulers(*node_ids: int) -> list[dict]:
        return [
            {"scheduler_id": n, "cpu_id": n, "parent_node_id": node_id}
            for n, node_id in enumerate(node_ids)
        ]

    node_metrics = [(0, 2048, 600), (1, 5000, 600), (2, None, None), (64, 1, 9000)]
    nodes = [
        dict(
            zip(("memory_node_id", "vas_committed_kb", "foreign_committed_kb"), metrics)
        )
        for metrics in node_metrics
    ]
    fleet = fleet_of(
        captures=[
            rows.make_capture(schedulers=make_schedulers(0, 1)),
            rows.make_capture(schedulers=make_schedulers(0, 0), server="one node"),
            rows.make_capture(schedulers=make_schedulers(0, 1), server="no details"),
            rows.make_capture(is_full=False, server="partial"),
        ],
        server_details=[
            CAPTURE_KEY | {"memory_nodes": nodes, "server": server}
            for server in ("db1", "db1", "one node")
        ],
    )
    sections = inventory.run_memory_report(fleet)
    assert collect_by_key(
        sections["servers"],
        "server",
        "node_count",
        "min_node_mb",
        "max_node_mb",
        "foreign_mb",
    ) == {
        "db1": (3, 2, 4, 1),
        "one node": (0, None, None, None),
        "no details": (0, None, None, None),
    }
    assert sorted(values(sections["nodes"], "server", "memory_node_id")) == [
        ("db1", n) for n in range(3)
    ]


def test_log_wait_start_persists_across_gaps_and_resets_on_change(spark, fleet_of):
    waits = [
        "LOG_BACKUP",
        "unlisted",
        "LOG_BACKUP",
        "NOTHING",
        "LOG_BACKUP",
        None,
        "LOG_BACKUP",
        "REPLICATION",
    ]
    details = [
        {
            "server": "db1",
            "captured_at": at(days=day),
            "database_options": [
                {"database_id": 6 if wait == "unlisted" else 5, "log_reuse_wait": wait}
            ],
        }
        for day, wait in enumerate(waits)
    ]
    options_df = inventory.database_options(
        spark, fleet_of(server_details=details * 2), [5]
    ).orderBy("captured_at")
    assert values(options_df, "log_wait_since") == [
        NOON,
        NOON,
        None,
        at(days=4),
        None,
        at(days=6),
        at(days=7),
    ]


def test_backup_exposure_merges_backups_across_captures(spark, fleet_of):
    def make_backup(
        backup_set_id: int,
        backup_type: str,
        offset_hours: float,
        is_copy_only: bool = False,
    ) -> dict:
        completion_fields = {
            "backup_finish_date": at(hours=offset_hours),
            "is_copy_only": is_copy_only,
        }
        return {
            "backup_set_id": backup_set_id,
            "database_name": "shop",
            "type": backup_type,
        } | completion_fields

    fleet = fleet_of(
        captures=[
            rows.make_capture(
                captured_at=at(days=-1),
                backups=[make_backup(1, "D", -50), make_backup(2, "L", -30)],
            ),
            rows.make_capture(
                backups=[
                    make_backup(2, "L", -30, True),
                    make_backup(3, "L", -2),
                    make_backup(4, "I", -2),
                    make_backup(5, "D", 1),
                ]
            ),
            rows.make_capture(captured_at=at(hours=2), is_full=False),
        ],
        db_catalog=[
            rows.SHOP_DATABASE,
            *(rows.SHOP_DATABASE | {"database_id": n, "name": "other"} for n in (2, 6)),
        ],
    )
    report_df = inventory.backup_exposure_report(spark, fleet)
    assert collect_by_key(
        report_df,
        "database_id",
        "backups",
        "last_full",
        "last_log",
        "exposure_seconds",
        "longest_gap_seconds",
    ) == {
        5: (3, at(hours=-50), at(hours=-2), 7200, 48 * 3600),
        6: (0, None, None, None, None),
    }


def test_open_findings_match_latest_verdict_streaks_in_health_report(
    spark, sample_source
):
    history = sorted(
        (
            row["server"],
            row["check_name"],
            row["captured_at"],
            row["severity"],
            row["verdict"],
        )
        for row in run_reference_sql(sample_source, "health_report").to_pylist()
    )
    latest_streaks = {
        key[:2]: list(streak)
        for key, streak in groupby(history, lambda row: (*row[:2], row[4]))
    }
    open_streaks = [
        streak for streak in latest_streaks.values() if streak[-1][3] != "ok"
    ]
    finding_types = [(streak[-1][1], streak[-1][4]) for streak in open_streaks]
    assert sorted(
        row[:-2] for row in values(health.open_health_findings(spark, sample_source))
    ) == [
        (*streak[-1], streak[0][2], len(streak), finding_types.count(finding_type))
        for streak, finding_type in zip(open_streaks, finding_types)
    ]


def test_every_non_ok_finding_has_unique_problem_description_and_advice(sample):
    findings_df = health.run_health_checks(sample).where("severity != 'ok'")
    explanations = collect_records(
        findings_df.select("check_name", "verdict", "problem", "advice").distinct()
    )
    assert len({row["problem"] for row in explanations}) == len(explanations) > 15
    assert all(
        len(row[column].split()) >= 4
        for row in explanations
        for column in ("problem", "advice")
    )
