"""Query plan and index reports: plan operators, missing indexes and index usage."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.operators import query_plans
from fleetpulse.operators.plan_cache import get_executed_queries
from fleetpulse.sources.telemetry import Source, Telemetry


def plan_operators(spark: SparkSession, source: Source) -> DataFrame:
    """Return one row per operator in each full query plan, with its tree position, exclusive cost and table."""
    return query_plans.plan_operators(Telemetry.open(spark, source).query_plans)


def missing_index_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return missing index suggestions from cached plans, merged per server, with estimated CPU time savings."""
    telemetry = Telemetry.open(spark, source)
    return query_plans.find_missing_indexes(
        get_executed_queries(telemetry.plan_cache), telemetry.query_plans
    )


def index_usage_report(spark: SparkSession, source: Source) -> DataFrame:
    """Count reads and writes per index from cached queries, and flag indexes that are maintained but never read."""
    telemetry = Telemetry.open(spark, source)
    return query_plans.compute_index_usage(
        get_executed_queries(telemetry.plan_cache),
        telemetry.query_plans,
        telemetry.db_catalog,
    )
