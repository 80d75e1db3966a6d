"""Parse ring buffer records, which hold a server's recent CPU utilization and memory pressure events."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from fleetpulse.functions.facts import lookup
from fleetpulse.functions.text import to_integer, null_if_blank
from fleetpulse.functions.times import elapsed_ms, ticks_to_timestamp
from fleetpulse.functions.units import kb_to_mb, truncated_mean
from fleetpulse.keys import CAPTURE_KEY
from fleetpulse.operators.captures import select_capture_facts, with_capture_facts
from fleetpulse.operators.xml import parse_xml

SLICE_MINUTES = 10
HISTORY_MINUTES = 120

# CPU percentage used by neither the database server nor the idle process, and a load status based on idle time.
OTHER_PCT = "greatest(100 - server_pct - idle_pct, 0)"
LOAD_VERDICT = "CASE WHEN idle_pct < 10 THEN 'warn_over_90' WHEN idle_pct < 30 THEN 'warn_over_70' ELSE 'ok' END"

# Maps each output column to its XML element in a memory record. Source values are in KB.
_MEMORY_ELEMENTS = {
    "total_physical_mb": "TotalPhysicalMemory",
    "free_physical_mb": "AvailablePhysicalMemory",
    "free_address_space_mb": "AvailableVirtualAddressSpace",
    "total_page_file_mb": "TotalPageFile",
    "free_page_file_mb": "AvailablePageFile",
}
_MEMORY_RECORD = "MemoryRecord STRUCT<MemoryUtilization STRING, {}>".format(
    ", ".join(f"{element} STRING" for element in _MEMORY_ELEMENTS.values())
)
_MEMORY_COLUMNS = [
    f"{kb_to_mb(to_integer(f'document.MemoryRecord.{element}'))} AS {column}"
    for column, element in _MEMORY_ELEMENTS.items()
]
_EVENT_TIME = f"{ticks_to_timestamp('ticks')} AS event_time"

# Nearly all CPU records have this format. Those that can be rebuilt exactly from their three values skip XML parsing.
_CANONICAL_CPU_RECORD = """concat('<Record id="', record_id, '"><SchedulerMonitorEvent><SystemHealth><ProcessUtilization>',
    server_pct, '</ProcessUtilization><SystemIdle>',
    idle_pct, '</SystemIdle></SystemHealth></SchedulerMonitorEvent></Record>')"""


def _filter_by_buffer_type(ring: DataFrame, buffer_type: str) -> DataFrame:
    """Return the non-null records of one ring buffer type."""
    records = ring.where(f"ring_buffer_type = '{buffer_type}' AND record IS NOT NULL")
    return records.selectExpr(*CAPTURE_KEY, "ticks", "record")


def _parse_records(ring: DataFrame, buffer_type: str, schema: str) -> DataFrame:
    """Parse the distinct records of one ring buffer type into ``document``, dropping malformed XML."""
    return parse_xml(
        _filter_by_buffer_type(ring, buffer_type).distinct(), "record", "Record", schema
    ).where("is_well_formed")


def _parse_cpu_readings(ring: DataFrame, keep_repeats: bool) -> DataFrame:
    health_path = "document.SchedulerMonitorEvent.SystemHealth"
    schema = """_id STRING,
        SchedulerMonitorEvent STRUCT<SystemHealth STRUCT<ProcessUtilization STRING, SystemIdle STRING>>"""

    def extract_int_between(start_delim: str, end_delim: str) -> str:
        return to_integer(
            f"substring_index(substring_index(record, '{end_delim}', 1), '{start_delim}', -1)"
        )

    def with_xml_fallback(column: str, xml_field: str) -> str:
        return f"nvl2(unusual, {to_integer(xml_field)}, {column}) AS {column}"

    readings = (
        _filter_by_buffer_type(ring, "RING_BUFFER_SCHEDULER_MONITOR")
        .selectExpr(
            "*",
            f"""{extract_int_between('"', '">')} AS record_id""",
            f"{extract_int_between('>', '</ProcessUtilization>')} AS server_pct",
            f"{extract_int_between('>', '</SystemIdle>')} AS idle_pct",
        )
        .selectExpr(
            "* EXCEPT (record)", f"nullif(record, {_CANONICAL_CPU_RECORD}) AS unusual"
        )
    )
    return (
        parse_xml(
            readings if keep_repeats else readings.distinct(),
            "unusual",
            "Record",
            schema,
        )
        .where(f"unusual IS NULL OR {health_path} IS NOT NULL")
        .selectExpr(
            *CAPTURE_KEY,
            "ticks",
            with_xml_fallback("record_id", "document._id"),
            with_xml_fallback("server_pct", f"{health_path}.ProcessUtilization"),
            with_xml_fallback("idle_pct", f"{health_path}.SystemIdle"),
        )
        .selectExpr("*", "100 - idle_pct AS total_pct")
    )


def cpu_samples(
    ring: DataFrame, captures: DataFrame, keep_repeats: bool = False
) -> DataFrame:
    """Return each capture's per-minute CPU samples, with timestamps derived from the capture's tick count.

    Callers that tolerate duplicate records can set ``keep_repeats`` to skip deduplication and avoid a shuffle.
    """
    readings = with_capture_facts(
        _parse_cpu_readings(ring, keep_repeats), captures, "ms_ticks", how="inner"
    )
    return readings.selectExpr(
        *CAPTURE_KEY, "record_id", _EVENT_TIME, "server_pct", "idle_pct", "total_pct"
    )


def get_latest_cpu_sample(ring: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the sample with the highest record id in each capture, which is the CPU load at capture time."""
    latest = expr("max(struct(record_id, total_pct, server_pct)) AS latest")
    latest_per_capture = (
        _parse_cpu_readings(ring, keep_repeats=True).groupBy(*CAPTURE_KEY).agg(latest)
    )
    return latest_per_capture.join(select_capture_facts(captures), CAPTURE_KEY).select(
        *CAPTURE_KEY, "latest.*"
    )


def aggregate_cpu_slices(samples: DataFrame) -> DataFrame:
    """Average CPU utilization over ten-minute slices before each capture, omitting slices with no samples."""
    slice_index = f"{elapsed_ms('event_time')} div {SLICE_MINUTES * 60_000}"
    return (
        samples.selectExpr(
            "*", f"({slice_index} + 1) * {SLICE_MINUTES} AS slice_minutes"
        )
        .where(f"slice_minutes <= {HISTORY_MINUTES}")
        .groupBy(*CAPTURE_KEY, "slice_minutes")
        .agg(
            expr("count(*) AS samples"),
            expr(f"{truncated_mean('server_pct')} AS server_pct"),
            expr(f"{truncated_mean('idle_pct')} AS idle_pct"),
        )
    )


def build_dense_cpu_slices(samples: DataFrame, captures: DataFrame) -> DataFrame:
    """Return all twelve slices of the two hours before each capture, labeled by their upper bound in minutes ago."""
    slices = select_capture_facts(captures).selectExpr(
        *CAPTURE_KEY,
        f"explode(sequence({SLICE_MINUTES}L, {HISTORY_MINUTES}L, {SLICE_MINUTES}L)) AS slice_minutes",
    )
    dense_slices = slices.join(
        aggregate_cpu_slices(samples), [*CAPTURE_KEY, "slice_minutes"], "left"
    )
    return dense_slices.fillna(0, ["samples"]).selectExpr(
        "*", f"{OTHER_PCT} AS other_pct"
    )


def extract_memory_notifications(ring: DataFrame, captures: DataFrame) -> DataFrame:
    """Return resource monitor notifications with the host's memory metrics at event time."""
    return (
        _parse_records(
            ring,
            "RING_BUFFER_RESOURCE_MONITOR",
            f"ResourceMonitor STRUCT<Notification STRING>, {_MEMORY_RECORD}",
        )
        .transform(with_capture_facts, captures, "ms_ticks", how="inner")
        .selectExpr(
            *CAPTURE_KEY,
            _EVENT_TIME,
            f"{null_if_blank('document.ResourceMonitor.Notification')} AS notification",
            *_MEMORY_COLUMNS,
        )
    )


def extract_oom_events(ring: DataFrame, captures: DataFrame) -> DataFrame:
    """Return failed memory allocations with their resource pool and the host's memory metrics at event time."""
    schema = f"OOM STRUCT<Action STRING, Resources STRING, Task STRING, Pool STRING>, {_MEMORY_RECORD}"
    pool_id = to_integer("document.OOM.Pool")
    return (
        _parse_records(ring, "RING_BUFFER_OOM", schema)
        .transform(with_capture_facts, captures, "ms_ticks", "pools", how="inner")
        .selectExpr(
            *CAPTURE_KEY,
            _EVENT_TIME,
            f"{null_if_blank('document.OOM.Action')} AS oom_action",
            f"{to_integer('document.OOM.Resources')} AS resources",
            f"{null_if_blank('document.OOM.Task')} AS task",
            f"{pool_id} AS pool_id",
            f"{lookup('pools', 'pool_id', pool_id, 'name')} AS pool_name",
            f"{to_integer('document.MemoryRecord.MemoryUtilization')} AS utilization_pct",
            *_MEMORY_COLUMNS,
        )
    )
