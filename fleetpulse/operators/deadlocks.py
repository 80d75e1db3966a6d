"""Parse deadlock graphs and identify the processes, statements and tables involved."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr

from fleetpulse.cluster import checkpoint
from fleetpulse.functions.text import handle, to_integer, null_if_blank
from fleetpulse.functions.times import parse_iso_timestamp
from fleetpulse.operators.catalog import (
    with_agent_job,
    with_database_name,
    with_object_name,
)
from fleetpulse.operators.events import IS_ACCEPTED, parse_events
from fleetpulse.operators.graphs import components
from fleetpulse.operators.hot_keys import find_hot_groups, look_up
from fleetpulse.operators.repeats import drop_repeats
from fleetpulse.operators.statements import (
    FRAME_OFFSETS,
    with_batch_columns,
    with_statement,
)

DEADLOCK_EVENT = "xml_deadlock_report"
_IS_DEADLOCK = f"event_name = '{DEADLOCK_EVENT}'"

# Broadcast the latest deadlock ids up to this row count. Above it, fall back to a shuffle join.
MAX_BROADCAST_IDS = 2_000_000

# Declare the full graph schema, because nested XML loses its escaping when read as a string.
_GRAPH_SCHEMA = """data ARRAY<STRUCT<value STRUCT<deadlock STRUCT<
    `victim-list` STRUCT<victimProcess ARRAY<STRUCT<_id STRING>>>,
    `process-list` STRUCT<process ARRAY<STRUCT<
        _id STRING, _spid STRING, _clientapp STRING, _hostname STRING, _transactionname STRING,
        _lasttranstarted STRING,
        executionStack STRUCT<frame ARRAY<STRUCT<
            _procname STRING, _line STRING, _stmtstart STRING, _stmtend STRING, _sqlhandle STRING>>>>>>,
    `resource-list` STRUCT<
        pagelock ARRAY<STRUCT<_objectname STRING>>,
        keylock ARRAY<STRUCT<_objectname STRING, _indexname STRING>>>>>>>"""


def parse_deadlocks(event_log: DataFrame) -> DataFrame:
    """Return one row per deadlock, valid or not, with arrays of its victims, processes, page locks and key locks."""
    return drop_repeats(
        _parse_deadlock_graphs(event_log.where(_IS_DEADLOCK)), ["event_id"]
    )


def build_deadlock_index(event_log: DataFrame) -> DataFrame:
    """Return one narrow row per deadlock, valid or not, with its id, server, outcome and event time."""
    validated = parse_events(event_log.where(_IS_DEADLOCK), [])
    return validated.select(
        "event_id", "server", "event_name", "outcome", "event_time"
    ).distinct()


def get_latest_deadlocks(
    event_log: DataFrame, deadlock_index: DataFrame, count: int = 50
) -> DataFrame:
    """Return each server's latest ``count`` valid deadlocks in the ``parse_deadlocks`` schema, plus ``deadlock_no``.

    ``deadlock_no`` is 1 for the most recent. Ranking runs on the output of ``build_deadlock_index``, within each
    partition first, so only the selected graphs are parsed or shuffled.
    """
    if count < 1:
        raise ValueError("the number of deadlocks must be at least 1")
    latest_ids = checkpoint(
        deadlock_index.where(IS_ACCEPTED)
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY server ORDER BY event_time DESC, event_id DESC) AS place",
        )
        .where(col("place") <= count)
        .selectExpr("event_id", "bigint(place) AS deadlock_no")
    )
    join_ids = (
        broadcast(latest_ids) if latest_ids.count() <= MAX_BROADCAST_IDS else latest_ids
    )
    return _parse_deadlock_graphs(
        drop_repeats(
            event_log.where(_IS_DEADLOCK).join(join_ids, "event_id"), ["event_id"]
        )
    )


def _parse_deadlock_graphs(events: DataFrame) -> DataFrame:
    return (
        parse_events(events, [_GRAPH_SCHEMA])
        .selectExpr("*", "get(array_compact(document.data.value.deadlock), 0) AS graph")
        .selectExpr(
            "* EXCEPT (event_data, document, graph)",
            "graph.`victim-list`.victimProcess._id AS victims",
            "graph.`process-list`.process AS processes",
            "graph.`resource-list`.pagelock AS page_locks",
            "graph.`resource-list`.keylock AS key_locks",
        )
    )


def explode_deadlock_frames(deadlocks: DataFrame, *graph_columns: str) -> DataFrame:
    """Return one row per stack frame of each process, with the graph's first page lock and first key lock."""
    processes = deadlocks.where(IS_ACCEPTED).selectExpr(
        "event_id",
        "server",
        "event_time",
        *graph_columns,
        "victims",
        "get(page_locks, 0) AS page_lock",
        "get(key_locks, 0) AS key_lock",
        "posexplode(processes) AS (process_index, process)",
    )
    return processes.selectExpr(
        "*", "posexplode(process.executionStack.frame) AS (frame_index, frame)"
    ).selectExpr(
        "event_id",
        "process_index + 1L AS process_no",
        "frame_index + 1L AS frame_no",
        "server",
        *graph_columns,
        "event_time",
        f"{null_if_blank('process._id')} AS process_id",
        f"array_contains(victims, {null_if_blank('process._id')}) IS TRUE AS is_victim",
        f"{to_integer('process._spid')} AS spid",
        f"{null_if_blank('process._clientapp')} AS client_app",
        f"{null_if_blank('process._hostname')} AS host_name",
        f"{null_if_blank('process._transactionname')} AS transaction_name",
        f"{parse_iso_timestamp('process._lasttranstarted')} AS transaction_start",
        f"{null_if_blank('frame._procname')} AS proc_name",
        f"{to_integer('frame._line')} AS line",
        f"{to_integer('frame._stmtstart')} AS offset_start",
        f"{to_integer('frame._stmtend')} AS offset_end",
        f"{handle('frame._sqlhandle')} AS sql_handle",
        f"{null_if_blank('page_lock._objectname')} AS page_lock_object",
        f"{null_if_blank('key_lock._objectname')} AS key_lock_object",
        f"{null_if_blank('key_lock._indexname')} AS key_lock_index",
    )


def with_frame_object(
    frames: DataFrame, plan_cache: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add the name of the procedure, function or trigger that each frame was executing."""
    return with_object_name(
        with_batch_columns(frames, plan_cache, "database_id", "object_id"), catalog
    )


def resolve_frames(
    frames: DataFrame, plan_cache: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Add each frame's statement, database and object, and the Agent job that started its process."""
    with_statements = with_statement(
        frames, plan_cache, FRAME_OFFSETS, also=["database_id", "object_id"]
    )
    with_names = with_object_name(with_database_name(with_statements, catalog), catalog)
    return with_agent_job(with_names, catalog, program="client_app")


def count_deadlocks_by_object(frames: DataFrame) -> DataFrame:
    """Count frames and distinct deadlocks per server, object and victim flag."""
    return frames.groupBy("server", "object_name", "is_victim").agg(
        expr("count(*) AS frames"),
        expr("count(DISTINCT event_id) AS deadlocks"),
        expr("max(event_time) AS last_time"),
    )


def group_connected_tables(deadlocks: DataFrame) -> DataFrame:
    """Group each server's tables into connected components, where tables in the same deadlock are connected.

    Each table gets one edge to the minimum table name in its deadlock, which gives the same components as adding
    an edge for every pair.
    """
    object_names = "coalesce(page_locks._objectname, array()) || coalesce(key_locks._objectname, array())"
    edges = checkpoint(
        deadlocks.where(IS_ACCEPTED)
        .selectExpr(
            "server",
            rf"array_distinct(filter({object_names}, name -> name RLIKE r'\S')) AS objects",
        )
        .selectExpr("server", "objects", "array_min(objects) AS target")
        .selectExpr("server", "explode(objects) AS source", "target")
        .groupBy("server", "source", "target")
        .agg(expr("count(*) AS deadlocks"))
    )
    component_labels = components(
        edges.drop("deadlocks"), ["server"], find_hot_groups(edges, ["server"])
    )
    members = component_labels.toDF("server", "object_name", "group_name")
    group_sizes = members.groupBy("server", "group_name").agg(
        expr("count(*) AS group_size")
    )
    counts = edges.groupBy("server", expr("source AS object_name")).agg(
        expr("sum(deadlocks) AS deadlocks")
    )
    return (
        look_up(members, group_sizes, ["server", "group_name"])
        .join(counts, ["server", "object_name"])
        .select("server", "object_name", "group_name", "group_size", "deadlocks")
    )
