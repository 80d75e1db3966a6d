"""Resolve database, object and scheduled job ids in telemetry to names.

Every lookup is a left join to a table that is unique on the join key, so it never drops or duplicates rows. The
catalog does not grow with traffic, and Spark broadcasts it as long as its measured size is below the threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetpulse.functions.facts import lookup
from fleetpulse.functions.text import extract_group, to_integer
from fleetpulse.keys import DATABASE, OBJECT_KEY
from fleetpulse.operators.hot_keys import look_up

# The hidden Resource database holds system objects and is not listed in any catalog.
RESOURCE_DATABASE_ID = 32767
RESOURCE_DATABASE_NAME = "ResourceDB"
TEMP_DATABASE_ID = 2
LAST_SYSTEM_DATABASE_ID = 4

# Program names used by SQL Server Agent and SQL Server Profiler connections, and their display labels.
JOB_STEP_PROGRAM_PATTERN = (
    r"^SQLAgent - TSQL JobStep \(Job 0x([0-9A-Fa-f]{32}) : Step (\d+)\)\z"
)
JOB_LABEL = "SQL Job = "
PROFILER_PREFIX = "SQL Server Prof"
PROFILER_LABEL = "SQL Server Profiler"


def get_database_names(catalog: DataFrame) -> DataFrame:
    """Return one row per database, with ``database_name``."""
    return catalog.selectExpr(*DATABASE, "name AS database_name")


def with_database_name(
    df: DataFrame, catalog: DataFrame, name_resource_database: bool = False
) -> DataFrame:
    """Add the ``database_name`` for each row's ``database_id``."""
    enriched = df.join(get_database_names(catalog), DATABASE, "left")
    if name_resource_database:
        name_expr = f"IF(database_id = {RESOURCE_DATABASE_ID}, '{RESOURCE_DATABASE_NAME}', database_name)"
        enriched = enriched.withColumn("database_name", expr(name_expr))
    return enriched


def get_catalog_objects(catalog: DataFrame, *database_columns: str) -> DataFrame:
    """Return one row per object, with ``object_name``, ``object_type``, ``schema_id`` and ``schema_name``."""
    return catalog.selectExpr(
        *DATABASE, *database_columns, "db_schemas", "inline(objects)"
    ).selectExpr(
        *OBJECT_KEY,
        *database_columns,
        "name AS object_name",
        "type AS object_type",
        "schema_id",
        f"{lookup('db_schemas', 'schema_id', 'schema_id', 'name')} AS schema_name",
    )


def with_object_name(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add ``schema_name`` and ``object_name`` for the ``database_id`` and ``object_id`` of a cached batch.

    The plan cache negates some object ids, so an object also matches on its negated id, unless another
    object actually has that id.
    """
    negative_ids = expr("filter(objects.object_id, id -> id < 0)")
    lookup_ids = """IF(object_id > 0 AND NOT array_contains(negative_ids, -object_id),
                       array(object_id, -object_id), array(object_id))"""
    objects = get_catalog_objects(
        catalog.withColumn("negative_ids", negative_ids), "negative_ids"
    )
    object_names = objects.selectExpr(
        *DATABASE, f"explode({lookup_ids}) AS object_id", "schema_name", "object_name"
    )
    return df.join(object_names, OBJECT_KEY, "left")


def with_agent_job(
    df: DataFrame, catalog: DataFrame, program: str = "program_name"
) -> DataFrame:
    """Add ``job_id``, ``step_id``, ``job_name``, ``step_name`` and a readable ``program_label``.

    A job step's program name contains the job's GUID as raw bytes, with the first three groups in little-endian order.
    """
    job_id = f"""regexp_replace(lower({extract_group(program, JOB_STEP_PROGRAM_PATTERN)}),
        '(..)(..)(..)(..)(..)(..)(..)(..)(....)(.+)', '$4$3$2$1-$6$5-$8$7-$9-$10')"""
    step_id = to_integer(extract_group(program, JOB_STEP_PROGRAM_PATTERN, group=2))
    job_steps = catalog.selectExpr("server", "inline(job_steps)")
    job_key = ["server", "job_id"]
    step_key = ["server", "job_id", "step_id"]
    return (
        df.selectExpr("*", f"{job_id} AS job_id", f"{step_id} AS step_id")
        .transform(
            look_up,
            job_steps.groupBy(*job_key).agg(expr("min(job_name) AS job_name")),
            job_key,
        )
        .transform(
            look_up,
            job_steps.groupBy(*step_key).agg(expr("min(step_name) AS step_name")),
            step_key,
        )
        .selectExpr(
            "*",
            f"""CASE WHEN job_id IS NOT NULL THEN '{JOB_LABEL}' || job_name
                     WHEN startswith({program}, '{PROFILER_PREFIX}') THEN '{PROFILER_LABEL}'
                     ELSE {program} END AS program_label""",
        )
    )
