"""CPU load in clock-aligned ten-minute windows, updated incrementally as ring buffer records arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetpulse.cluster import new_scratch_path
from fleetpulse.functions.times import MINUTE, period_start, utc_date
from fleetpulse.functions.units import safe_int_divide
from fleetpulse.operators import ring
from fleetpulse.sources.files import stream_table, table_glob
from fleetpulse.sources.store import Transaction, Store
from fleetpulse.sources.telemetry import Telemetry
from fleetpulse.streaming.runner import run_stream

SAMPLES_TABLE = "cpu_samples"
WINDOWS_TABLE = "cpu_windows"

# Successive captures repeat records, so samples are deduplicated on all of these columns.
SAMPLE_COLUMNS = ["server", "event_time", "record_id", "server_pct", "idle_pct"]

_WINDOW_KEYS = ["server", "window_start"]

# Each sample's contribution to its window. Store sums instead of means so that late samples can be merged in.
_PARTIAL_AGGREGATES = {
    "samples": "1L",
    "server_total": "server_pct",
    "server_readings": "bigint(server_pct IS NOT NULL)",
    "idle_total": "idle_pct",
    "idle_readings": "bigint(idle_pct IS NOT NULL)",
}


def _sum_by_window(shares: DataFrame) -> DataFrame:
    return shares.groupBy(*_WINDOW_KEYS).agg(
        *(F.expr(f"sum({column}) AS {column}") for column in _PARTIAL_AGGREGATES)
    )


def stream_cpu_load(
    ring_records_df: DataFrame,
    telemetry: Telemetry,
    target: str,
    every: str | None = None,
) -> Store:
    """Update ``cpu_windows`` from a stream of ring buffer records, counting each sample exactly once."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        time_ranges_df = batch_df.selectExpr(
            "server", "captured_at AS first", "captured_at AS last"
        )
        captures_df = telemetry.reopened().during("captures", time_ranges_df)
        samples_df = (
            ring.cpu_samples(batch_df, captures_df, keep_repeats=True)
            .selectExpr(*SAMPLE_COLUMNS)
            .distinct()
        )
        new_samples_df = txn.insert_new(
            SAMPLES_TABLE, samples_df, SAMPLE_COLUMNS, time="event_time"
        )
        partial_aggs_df = new_samples_df.selectExpr(
            "server",
            f"{period_start('event_time', ring.SLICE_MINUTES * MINUTE)} AS window_start",
            *(f"{expr} AS {column}" for column, expr in _PARTIAL_AGGREGATES.items()),
        )
        txn.merge(
            WINDOWS_TABLE, partial_aggs_df, _sum_by_window, utc_date("window_start")
        )

    return run_stream(ring_records_df, WINDOWS_TABLE, target, process_batch, every)


def read_cpu_load(store: Store) -> DataFrame:
    """Return the stored windows with their mean CPU load and load classification."""
    return (
        store.read(WINDOWS_TABLE)
        .selectExpr(
            *_WINDOW_KEYS,
            "samples",
            f"{safe_int_divide('server_total', 'server_readings')} AS server_pct",
            f"{safe_int_divide('idle_total', 'idle_readings')} AS idle_pct",
        )
        .selectExpr(
            "*", f"{ring.OTHER_PCT} AS other_pct", f"{ring.LOAD_VERDICT} AS verdict"
        )
    )


def cpu_load_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream ring buffer records and return CPU load per server and ten-minute window, flagging overloaded windows."""
    ring_records_df = stream_table(
        spark, "ring_records", table_glob(source, "ring_records")
    )
    target = target or new_scratch_path(spark, "cpu-load")
    return read_cpu_load(
        stream_cpu_load(ring_records_df, Telemetry.open(spark, source), target, every)
    )
