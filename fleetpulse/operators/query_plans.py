"""Analysis of full query plans: operators, index usage and missing indexes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr

from fleetpulse.functions.plan_xml import parse_plan_elements
from fleetpulse.functions.text import literal
from fleetpulse.keys import DATABASE, OBJECT_KEY
from fleetpulse.operators.catalog import get_catalog_objects
from fleetpulse.operators.repeats import drop_repeats
from fleetpulse.operators.statements import STATEMENT_PLAN_KEYS

TABLE = ["database_name", "schema_name", "table_name"]
COLUMN_USAGES = {
    "EQUALITY": "equality_columns",
    "INEQUALITY": "inequality_columns",
    "INCLUDE": "include_columns",
}

# Maps each index access type to a regex for the operator name's suffix.
ACCESS_TYPE_PATTERNS = {
    "seeks": "Seek",
    "scans": "Scan",
    "lookups": "Lookup",
    "writes": "Insert|Update|Delete",
}

_DECIMAL_PATTERN = literal(r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z")


def clean_attribute(value: str) -> str:
    """Build a SQL expression that trims an XML attribute, or is null if the attribute is missing or blank."""
    return rf"IF({value} RLIKE r'\S', trim({value}), NULL)"


def number(value: str) -> str:
    """Build a SQL expression that casts an XML attribute to a double, or is null if it is not a finite decimal."""
    parsed = f"try_cast(trim({value}) AS DOUBLE)"
    return f"IF(trim({value}) RLIKE {_DECIMAL_PATTERN} AND abs({parsed}) < double('inf'), {parsed}, NULL)"


def _table_name_columns(element: str) -> list[str]:
    attribute_columns = zip(("Database", "Schema", "Table"), TABLE)
    return [
        f"{clean_attribute(f'{element}.{attribute}')} AS {column}"
        for attribute, column in attribute_columns
    ]


def with_plan(rows: DataFrame) -> DataFrame:
    """Parse ``plan_xml`` into a ``plan`` column.

    Wrapping the result in ``explode`` keeps predicate pushdown from repeating the parse in downstream filters.
    """
    return rows.withColumn("plan", explode(array(parse_plan_elements("plan_xml"))))


def get_latest_plans(query_plans: DataFrame) -> DataFrame:
    """Return the ``plan_xml`` from the latest compilation of each statement."""
    recency_rank = f"row_number() OVER (PARTITION BY {', '.join(STATEMENT_PLAN_KEYS)} ORDER BY plan_id DESC) AS age"
    return (
        query_plans.selectExpr("*", recency_rank)
        .where("age = 1")
        .select(*STATEMENT_PLAN_KEYS, "plan_xml")
    )


def plan_operators(query_plans: DataFrame) -> DataFrame:
    """Return one row per operator of each parseable plan, with its tree position, exclusive cost and table.

    The window that sums child costs reuses the ``plan_id`` partitioning from deduplication, avoiding a second shuffle.
    """
    first_object = (
        "get(plan.Object, int(array_position(plan.Object.RelOp, place + 1)) - 1)"
    )
    operator_structs = f"transform(plan.RelOp, (op, place) -> struct(place + 1L AS operator_no, op, {first_object} AS object))"
    operators = (
        with_plan(drop_repeats(query_plans, ["plan_id"]))
        .selectExpr("plan_id", "server", f"inline({operator_structs})")
        .selectExpr(
            "plan_id",
            "operator_no",
            "server",
            "bigint(op.RelOp) AS parent_no",
            "bigint(op.depth) AS depth",
            f"{clean_attribute('op.PhysicalOp')} AS physical_op",
            f"{number('op.EstimateRows')} AS estimated_rows",
            f"{number('op.EstimatedTotalSubtreeCost')} AS subtree_cost",
            *_table_name_columns("object"),
            f"{clean_attribute('object.Index')} AS index_name",
        )
    )
    input_cost = (
        "sum(IF(is_input, subtree_cost, 0)) OVER (PARTITION BY plan_id, owner_no)"
    )
    own_cost = "nvl2(subtree_cost, round(greatest(subtree_cost - input_cost, 0), 6), NULL) AS own_cost"
    name_columns = [*TABLE, "index_name"]
    return (
        operators.selectExpr(
            "*", "stack(2, operator_no, false, parent_no, true) AS (owner_no, is_input)"
        )
        .selectExpr("*", f"{input_cost} AS input_cost")
        .where("NOT is_input")
        .selectExpr(
            *(column for column in operators.columns if column not in name_columns),
            own_cost,
            *name_columns,
        )
    )


def _join_latest_plans(queries: DataFrame, query_plans: DataFrame) -> DataFrame:
    return with_plan(queries.join(get_latest_plans(query_plans), STATEMENT_PLAN_KEYS))


def find_missing_indexes(queries: DataFrame, query_plans: DataFrame) -> DataFrame:
    """Aggregate missing index suggestions from the latest plans of ``queries`` per server, with estimated CPU savings.

    Suggestions that differ only in column order are treated as the same index. Each plan counts once per index,
    using its maximum impact.
    """

    def build_column_list(usage: str) -> str:
        has_usage = f"trim(get(plan.ColumnGroup, c.ColumnGroup - 1).Usage) = '{usage}'"
        index_columns = (
            f"filter(plan.Column, c -> c.MissingIndex = place + 1 AND {has_usage})"
        )
        column_names = f"transform({index_columns}, c -> {clean_attribute('c.Name')})"
        return f"array_join(sort_array(array_distinct({column_names})), ',') AS {COLUMN_USAGES[usage]}"

    index_keys = [*TABLE, *COLUMN_USAGES.values()]
    impact = number("get(plan.MissingIndexGroup, wish.MissingIndexGroup - 1).Impact")
    return (
        _join_latest_plans(queries, query_plans)
        .selectExpr("*", "posexplode(plan.MissingIndex) AS (place, wish)")
        .selectExpr(
            "*", *_table_name_columns("wish"), *map(build_column_list, COLUMN_USAGES)
        )
        .groupBy(
            *STATEMENT_PLAN_KEYS, "execution_count", "total_worker_time", *index_keys
        )
        .agg(expr(f"max({impact}) AS impact"))
        .groupBy("server", *index_keys)
        .agg(
            expr("count(*) AS queries"),
            expr("sum(execution_count) AS executions"),
            expr("max(impact) AS max_impact"),
            expr("sum(total_worker_time * impact / 100) AS saved_cpu_us"),
        )
    )


def compute_index_usage(
    queries: DataFrame, query_plans: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Count the seeks, scans, lookups and writes on each catalog index across all executions of ``queries``.

    Plans reference a heap by table name only. ``is_write_only`` flags secondary indexes that are written but never read.
    """
    operator_name = "trim(get(operators, object.RelOp - 1))"
    count_exprs = (
        expr(
            rf"sum(IF({operator_name} RLIKE r'(?:{suffix_pattern})\z', execution_count, 0)) AS {access_type}"
        )
        for access_type, suffix_pattern in ACCESS_TYPE_PATTERNS.items()
    )
    access_counts = (
        _join_latest_plans(queries, query_plans)
        .selectExpr(
            "server",
            "execution_count",
            "plan.RelOp.PhysicalOp AS operators",
            "explode(plan.Object) AS object",
        )
        .selectExpr(
            "*",
            *_table_name_columns("object"),
            f"coalesce({clean_attribute('object.Index')}, '') AS called",
        )
        .groupBy("server", *TABLE, "called")
        .agg(*count_exprs)
    )
    index_aliases = "array(nullif(index_name, ''), IF(index_id = 0, '', NULL))"
    return (
        catalog.selectExpr(*DATABASE, "name AS database_name", "inline(db_indexes)")
        .withColumnRenamed("name", "index_name")
        .join(
            get_catalog_objects(catalog).withColumnRenamed("object_name", "table_name"),
            OBJECT_KEY,
            "left",
        )
        .selectExpr("*", f"explode_outer(array_compact({index_aliases})) AS called")
        .join(access_counts, ["server", *TABLE, "called"], "left")
        .groupBy(*OBJECT_KEY, "index_id", *TABLE, "index_name")
        .agg(
            *(
                expr(f"coalesce(sum({access_type}), 0) AS {access_type}")
                for access_type in ACCESS_TYPE_PATTERNS
            )
        )
        .selectExpr(
            "*",
            "index_id > 1 AND writes > 0 AND seeks = 0 AND scans = 0 AND lookups = 0 AS is_write_only",
        )
    )
