"""Test plan XML shredding against a recursive reference parser, and the index reports on handwritten plans."""

from xml.etree import ElementTree

import pyarrow.parquet as pq
import pytest

from fleetpulse.plans import indexes
from tests import rows
from tests.support import collect_by_key, values

ORDERS = 'Database="shop" Schema="dbo" Table="orders"'


def plan(body: str) -> str:
    return f"<ShowPlanXML><StmtSimple><QueryPlan>{body}</QueryPlan></StmtSimple></ShowPlanXML>"


def make_operator_xml(physical_op: str, inner_xml: str = "", cost: str = "1") -> str:
    return f'<RelOp PhysicalOp="{physical_op}" EstimatedTotalSubtreeCost="{cost}"><Detail>{inner_xml}</Detail></RelOp>'


def query(
    sql_handle: str, executions: int, cpu_time: int | None = None, kind: str = "query"
) -> dict:
    statement = {
        "kind": kind,
        "plan_handle": "p0",
        "statement_start_offset": 0,
        "statement_end_offset": -1,
    }
    return rows.make_sql_batch(
        sql_handle,
        "",
        stats=[
            statement | {"execution_count": executions, "total_worker_time": cpu_time}
        ],
    )


def parse_operators_recursively(xml: str | None) -> list[tuple]:
    """Walk the plan XML and return each operator's number, parent, depth, name, own cost and table."""

    def find_nearest_descendants(element, tag: str) -> list:
        matches_per_child = (
            (
                [child]
                if child.tag == tag
                else (
                    [] if child.tag == "RelOp" else find_nearest_descendants(child, tag)
                )
            )
            for child in element
        )
        return sum(matches_per_child, [])

    def get_subtree_cost(element) -> float | None:
        text = element.get("EstimatedTotalSubtreeCost", "")
        return float(text) if text[:1].isdigit() else None

    def visit(element, parent_no: int | None, depth: int) -> None:
        for child in find_nearest_descendants(element, "RelOp"):
            own_cost = get_subtree_cost(child) and max(
                get_subtree_cost(child)
                - sum(
                    get_subtree_cost(input_op) or 0
                    for input_op in find_nearest_descendants(child, "RelOp")
                ),
                0,
            )
            table = next(
                (obj.get("Table") for obj in find_nearest_descendants(child, "Object")),
                None,
            )
            operators.append(
                (
                    len(operators) + 1,
                    parent_no,
                    depth,
                    child.get("PhysicalOp"),
                    own_cost,
                    table,
                )
            )
            visit(child, len(operators), depth + 1)

    operators = []
    try:
        visit(ElementTree.fromstring(xml or ""), None, 0)
    except ElementTree.ParseError:
        return []
    return operators


def test_sample_plan_operators_match_reference_parser(spark, sample_source):
    plans = {
        row["plan_id"]: row["plan_xml"]
        for row in pq.read_table(f"{sample_source}/query_plans.parquet").to_pylist()
    }
    expected = [
        (plan_id, *operator)
        for plan_id in sorted(plans)
        for operator in parse_operators_recursively(plans[plan_id])
    ]
    operators_df = indexes.plan_operators(spark, sample_source).orderBy(
        "plan_id", "operator_no"
    )
    actual = values(
        operators_df,
        "plan_id",
        "operator_no",
        "parent_no",
        "depth",
        "physical_op",
        "own_cost",
        "table_name",
    )
    assert max(row[3] for row in actual) > 100
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected]


def test_plan_operators_handles_edge_case_attributes_and_malformed_plans(
    spark, fleet_of
):
    inputs_xml = (
        make_operator_xml(" Seek ", '<Object Table="R&amp;D"/>', " 2.5e0 ")
        + make_operator_xml(" ", cost="1e999")
        + make_operator_xml("X", cost="1d")
    )
    plan_xml = plan(
        make_operator_xml(
            "Top",
            make_operator_xml(
                "Join",
                f'{inputs_xml}<Object Table="late"/><Object Table="later"/>',
                "4",
            ),
            "3",
        )
    )
    # The malformed plans are synthetic test data.
    documents = [
        f'<?xml version="1.0" encoding="utf-16"?>\n{plan_xml}',
        plan_xml[:-3],
        make_operator_xml("Sort"),
        "",
        None,
    ]
    fleet = fleet_of(
        query_plans=[rows.make_full_plan(n, xml) for n, xml in enumerate(documents)] * 2
    )
    actual = collect_by_key(
        indexes.plan_operators(spark, fleet),
        "operator_no",
        "parent_no",
        "physical_op",
        "own_cost",
        "table_name",
    )
    assert actual == {
        1: (None, "Top", 0, None),
        2: (1, "Join", 1.5, "late"),
        3: (2, "Seek", 2.5, "R&D"),
        4: (2, None, None, None),
        5: (2, "X", None, None),
    }


def test_missing_index_suggestions_are_aggregated_across_latest_plans(spark, fleet_of):
    def make_missing_index_xml(impact: str, **column_groups: str) -> str:
        columns_xml = "".join(
            f'<ColumnGroup Usage="{usage}">{"".join(f"<Column Name={name!r}/>" for name in names)}</ColumnGroup>'
            for usage, names in column_groups.items()
        )
        index_xml = f"<MissingIndex {ORDERS}>{columns_xml}</MissingIndex>"
        return f'<MissingIndexGroup Impact="{impact}">{index_xml}</MissingIndexGroup>'

    fleet = fleet_of(
        plan_cache=[
            query("a", 10, 1000),
            query("b", 5, 400),
            query("c", 1),
            query("idle", 0),
            query("p", 9, 9, "procedure"),
        ],
        query_plans=[
            rows.make_full_plan(
                1, plan(make_missing_index_xml("99", EQUALITY="z")), "a"
            ),
            rows.make_full_plan(
                2,
                plan(
                    make_missing_index_xml("20", EQUALITY="ba ")
                    + make_missing_index_xml("50", EQUALITY="aab")
                ),
                "a",
            ),
            rows.make_full_plan(
                3,
                plan(
                    make_missing_index_xml("25", EQUALITY="ab")
                    + make_missing_index_xml("n/a", INEQUALITY="a", INCLUDE="cB")
                ),
                "b",
            ),
            rows.make_full_plan(
                4, plan(make_missing_index_xml("75", EQUALITY="ab")), "c"
            ),
            rows.make_full_plan(
                5, plan(make_missing_index_xml("80", EQUALITY="ab")), "idle"
            ),
            rows.make_full_plan(
                6, plan(make_missing_index_xml("85", EQUALITY="ab")), "p"
            ),
        ],
    )
    assert {row[4:] for row in values(indexes.missing_index_report(spark, fleet))} == {
        ("a,b", "", "", 3, 16, 75.0, 600.0),
        ("", "a", "B,c", 1, 5, None, None),
    }


def test_index_usage_is_weighted_by_execution_count(spark, fleet_of):
    def make_objects_xml(*index_names: str | None) -> str:
        return "".join(
            f'<Object {ORDERS} Index="{name}"/>' if name else f"<Object {ORDERS}/>"
            for name in index_names
        )

    index_names = [None, "pk", "by_date", "by_note", "unused"]
    read_ops_xml = make_operator_xml(
        "Index Seek", make_objects_xml("by_date", "by_date", "BY_NOTE")
    ) + make_operator_xml("Key Lookup", make_objects_xml("pk"))
    write_ops_xml = make_operator_xml(
        "Clustered Index Update",
        make_operator_xml("Table Scan", make_objects_xml(None))
        + make_objects_xml("pk", "by_date", "by_note"),
    )
    fleet = fleet_of(
        plan_cache=[query("a", 10), query("b", 3)],
        query_plans=[
            rows.make_full_plan(
                1,
                plan(
                    read_ops_xml + make_operator_xml("Sort", make_objects_xml("unused"))
                ),
                "a",
            ),
            rows.make_full_plan(2, plan(write_ops_xml), "b"),
        ],
        db_catalog=[
            rows.SHOP_DATABASE
            | {
                "db_indexes": [
                    {"object_id": 10, "index_id": n, "name": name}
                    for n, name in enumerate(index_names)
                ]
            }
        ],
    )
    usage_df = indexes.index_usage_report(spark, fleet)
    assert collect_by_key(
        usage_df, "index_name", "seeks", "scans", "lookups", "writes", "is_write_only"
    ) == {
        None: (0, 3, 0, 0, False),
        "pk": (0, 0, 10, 3, False),
        "by_date": (20, 0, 0, 3, False),
        "by_note": (0, 0, 0, 3, True),
        "unused": (0, 0, 0, 0, False),
    }
