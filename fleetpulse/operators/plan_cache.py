"""Plan cache statistics: cost per execution, plan regressions and diagnosis of the most expensive queries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from fleetpulse.functions.facts import only
from fleetpulse.functions.text import literal
from fleetpulse.functions.units import safe_int_divide
from fleetpulse.keys import BATCH
from fleetpulse.operators.catalog import (
    RESOURCE_DATABASE_ID,
    with_database_name,
    with_object_name,
)
from fleetpulse.operators.query_plans import get_latest_plans, number, with_plan
from fleetpulse.operators.statements import (
    BATCH_PLAN,
    STATEMENT_PLAN_KEYS,
    REQUEST_OFFSETS,
    extract_statement,
)

_STATEMENT_KEYS = [*BATCH, *REQUEST_OFFSETS]
_TOTAL_METRICS = (
    "elapsed_time",
    "worker_time",
    "logical_reads",
    "physical_reads",
    "logical_writes",
)

# Metrics that triage can rank queries by, mapped to their SQL expressions.
COST_METRICS = {
    "elapsed": "total_elapsed_time",
    "cpu": "total_worker_time",
    "reads": "total_logical_reads",
    "writes": "total_logical_writes",
    "executions": "execution_count",
    "average_elapsed": "total_elapsed_time div execution_count",
}

# Maps each finding to its (SQL condition, advice). Order matters: root causes come before symptoms.
DIAGNOSIS_RULES = {
    "regressed_plan": (
        "current_mean_us >= 1.5 * best_mean_us",
        "An earlier plan of this statement was clearly faster; force it.",
    ),
    "missing_join_predicate": (
        "arrays_overlap(plan.Warnings.NoJoinPredicate, array('1', 'true'))",
        "A join has no condition and pairs all rows; add the missing predicate.",
    ),
    "implicit_conversion": (
        "array_size(plan.PlanAffectingConvert) > 0",
        "A type conversion keeps an index from being used; align parameter and column types.",
    ),
    "missing_index": (
        "array_size(plan.MissingIndex) > 0",
        "The optimiser asked for an index; review its proposal.",
    ),
    "table_scan": (
        "array_contains(operators, 'Table Scan')",
        "A heap is read in full; index the columns that the statement filters on.",
    ),
    "index_scan": (
        "arrays_overlap(operators, array('Index Scan', 'Clustered Index Scan'))",
        "An index is read in full; make the predicate seekable or add a narrower index.",
    ),
    "large_loop_join": (
        "array_contains(large_operators, 'Nested Loops')",
        "A loop join runs over many rows; refresh statistics and check the inner side's index.",
    ),
    "large_sort": (
        "array_contains(large_operators, 'Sort')",
        "Many rows are sorted; an index in that order avoids it.",
    ),
    "large_hash": (
        "array_contains(large_operators, 'Hash Match')",
        "A hash over many rows needs a large memory grant; filter earlier or index the keys.",
    ),
    "parameter_sensitive": (
        "execution_count >= 10 AND max_worker_time / nullif(min_worker_time, 0) >= 50",
        "CPU per run varies widely, so one plan serves very different parameters; recompile or split the cases.",
    ),
    "reads_from_disk": (
        "total_physical_reads > 0.1 * total_logical_reads",
        "Much of what it reads is not cached; read less or give the server more memory.",
    ),
    "mostly_waiting": (
        "total_worker_time < 0.5 * total_elapsed_time",
        "It spends more time waiting than working; look at blocking and I/O.",
    ),
    "many_reads": (
        "total_logical_reads / execution_count >= 10000",
        "Every run reads many pages; a covering index or a tighter filter would cut them.",
    ),
    "very_frequent": (
        """execution_count >= 10 * greatest(unix_seconds(last_execution_time) - unix_seconds(cached_time), 60)
           AND cached_time <= last_execution_time AND total_elapsed_time / execution_count < 10000""",
        "It takes under 10 ms but runs ten times a second or more; batch or cache the calls.",
    ),
    "plan_not_cached": (
        "plan_xml IS NULL",
        "The plan was not captured; capture it while the statement runs.",
    ),
    "plan_unreadable": (
        "plan_xml IS NOT NULL AND plan IS NULL",
        "The captured plan is damaged; capture it again.",
    ),
}
DEFAULT_ADVICE = "Neither plan nor statistics show a known fault; review what the statement has to do."

# Minimum estimated row count for a plan operator to be considered large.
LARGE_OPERATOR_ROWS = 10_000


def _with_database_and_object_names(df: DataFrame, catalog: DataFrame) -> DataFrame:
    return with_object_name(
        with_database_name(df, catalog, name_resource_database=True), catalog
    )


def compute_execution_stats(plan_cache: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compute the cost per execution of each cached query, procedure, trigger and function, with its text and plan."""
    has_no_object = f"kind = 'query' OR database_id = {RESOURCE_DATABASE_ID}"
    entries = plan_cache.selectExpr(
        *BATCH, "text", "object_id", "plans", "inline(stats)"
    ).withColumns(
        {
            "object_id": expr(f"IF({has_no_object}, NULL, object_id)"),
            "query_plan": expr(BATCH_PLAN),
        }
    )
    return _with_database_and_object_names(entries, catalog).selectExpr(
        *BATCH,
        "kind",
        "plan_handle",
        *REQUEST_OFFSETS,
        "database_name",
        "object_name",
        "cached_time",
        "last_execution_time",
        "execution_count",
        *(
            f"{safe_int_divide(f'total_{metric}', 'execution_count')} AS avg_{metric}"
            for metric in _TOTAL_METRICS
        ),
        "last_elapsed_time",
        "min_worker_time",
        "max_worker_time",
        "text AS sql_text",
        "query_plan",
    )


def get_executed_queries(plan_cache: DataFrame, stats_expr: str = "stats") -> DataFrame:
    """Return statistics for cached statements executed at least once, with one row per statement and plan."""
    return plan_cache.selectExpr(*BATCH, f"inline({stats_expr})").where(
        "kind = 'query' AND execution_count > 0"
    )


def find_plan_regressions(plan_cache: DataFrame) -> DataFrame:
    """Find statements whose latest plan is slower than their best plan, and the time lost by not forcing the best."""
    fields = (
        "kind",
        "plan_handle",
        *REQUEST_OFFSETS,
        "cached_time",
        "execution_count",
        "total_elapsed_time",
    )
    return (
        get_executed_queries(plan_cache, only("stats", *fields))
        .where("cached_time IS NOT NULL AND total_elapsed_time IS NOT NULL")
        .selectExpr("*", "total_elapsed_time div execution_count AS mean")
        .groupBy(*_STATEMENT_KEYS)
        .agg(
            expr(
                "min(struct(-unix_micros(cached_time), plan_handle, mean, execution_count)) AS newest"
            ),
            expr("min(struct(mean, plan_handle)) AS best"),
        )
        .where("newest.mean > best.mean")
        .selectExpr(
            *_STATEMENT_KEYS,
            "newest.plan_handle AS current_plan",
            "best.plan_handle AS best_plan",
            "newest.mean AS current_mean_us",
            "best.mean AS best_mean_us",
            "(newest.mean - best.mean) * newest.execution_count AS lost_us",
        )
    )


def triage_top_queries(
    plan_cache: DataFrame,
    query_plans: DataFrame,
    catalog: DataFrame,
    top: int = 100,
    cost: str = "elapsed",
) -> DataFrame:
    """Return the fleet's ``top`` cached queries by ``cost``, with their ``findings`` and advice for the first finding.

    ``cost`` must be a key of ``COST_METRICS``. Ranking uses statistics only; SQL text and the latest full plan are
    processed only for the top queries.
    """
    if cost not in COST_METRICS or top < 1:
        raise ValueError(
            f"a triage needs a positive number of queries and a cost out of {', '.join(COST_METRICS)}"
        )
    top_queries = (
        get_executed_queries(plan_cache)
        .selectExpr("*", f"{COST_METRICS[cost]} AS cost")
        .where("cost IS NOT NULL")
        .orderBy(desc("cost"), *STATEMENT_PLAN_KEYS)
        .limit(top)
        .selectExpr(
            "*",
            f"bigint(row_number() OVER (ORDER BY cost DESC, {', '.join(STATEMENT_PLAN_KEYS)})) AS rank",
        )
    )
    batches = plan_cache.join(top_queries, BATCH, "left_semi")
    regressions = find_plan_regressions(batches).withColumnRenamed(
        "current_plan", "plan_handle"
    )
    large_ops = f"filter(plan.RelOp, op -> {number('op.EstimateRows')} >= {LARGE_OPERATOR_ROWS})"
    enriched = (
        plan_cache.selectExpr(*BATCH, "text", "object_id")
        .join(top_queries, BATCH)
        .join(regressions, STATEMENT_PLAN_KEYS, "left")
        .join(
            get_latest_plans(
                query_plans.join(top_queries, STATEMENT_PLAN_KEYS, "left_semi")
            ),
            STATEMENT_PLAN_KEYS,
            "left",
        )
        .transform(with_plan)
        .selectExpr(
            "*",
            "array_distinct(plan.RelOp.PhysicalOp) AS operators",
            f"{large_ops}.PhysicalOp AS large_operators",
        )
    )
    diagnoses = ", ".join(
        f"IF({condition}, struct('{finding}' AS finding, {literal(advice)} AS advice), NULL)"
        for finding, (condition, advice) in DIAGNOSIS_RULES.items()
    )
    statements = _with_database_and_object_names(
        extract_statement(enriched, "text"), catalog
    )
    return statements.selectExpr(
        "*", f"array_compact(array({diagnoses})) AS found"
    ).selectExpr(
        "rank",
        *STATEMENT_PLAN_KEYS,
        "database_name",
        "object_name",
        "statement",
        "cost",
        "execution_count",
        "total_elapsed_time div execution_count AS avg_elapsed_us",
        "total_worker_time div execution_count AS avg_cpu_us",
        "total_logical_reads div execution_count AS avg_logical_reads",
        "array_join(operators, ', ') AS plan_operators",
        "best_plan AS faster_plan_handle",
        "coalesce(nullif(array_join(found.finding, ', '), ''), 'none') AS findings",
        f"coalesce(get(found, 0).advice, {literal(DEFAULT_ADVICE)}) AS advice",
    )
