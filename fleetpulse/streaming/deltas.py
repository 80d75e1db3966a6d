"""Per-request resource usage deltas between consecutive captures, written incrementally as captures arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetpulse.cluster import cached, new_scratch_path
from fleetpulse.functions.times import utc_date
from fleetpulse.keys import CAPTURE_KEY, REQUEST_KEY
from fleetpulse.operators.captures import get_previous_captures
from fleetpulse.operators.repeats import drop_repeats
from fleetpulse.operators.usage import REQUEST_DELTAS, request_deltas
from fleetpulse.sources.files import stream_table, table_glob
from fleetpulse.sources.store import Transaction, Store
from fleetpulse.sources.telemetry import Telemetry
from fleetpulse.streaming.runner import run_stream

SAMPLES_TABLE = "request_samples"
DELTAS_TABLE = "request_deltas"

_DAY_PARTITION_EXPR = utc_date("captured_at")
_ADJACENT_TICKS = "array(capture_seq - 1, capture_seq + 1)"


def _explode_link_endpoints(links_df: DataFrame) -> DataFrame:
    return links_df.selectExpr(
        "server",
        "struct(*) AS link",
        "explode(array(previous_at, captured_at)) AS captured_at",
    )


def _get_adjacent_captures(
    telemetry: Telemetry, capture_keys_df: DataFrame
) -> DataFrame:
    """Return the captures within one ``capture_seq`` of each given capture, regardless of the time gap."""
    captures_df = telemetry.during(
        "captures",
        capture_keys_df.selectExpr(
            "server", "captured_at AS first", "captured_at AS last"
        ),
    )
    seq_ranges = (
        captures_df.groupBy(expr(_DAY_PARTITION_EXPR))
        .agg(F.min("capture_seq") - 1, F.max("capture_seq") + 1)
        .dropna()
        .collect()
    )
    seq_predicate = (
        " OR ".join(
            f"capture_seq BETWEEN {low} AND {high}" for _, low, high in seq_ranges
        )
        or "false"
    )
    adjacent_seqs_df = captures_df.selectExpr(
        "server", "captured_at AS own", f"explode({_ADJACENT_TICKS}) AS capture_seq"
    )
    candidates_df = (
        telemetry.captures.where(seq_predicate)
        .selectExpr("server", "capture_seq", "captured_at AS other")
        .distinct()
    )
    pairs_df = adjacent_seqs_df.join(candidates_df, ["server", "capture_seq"])
    time_ranges_df = pairs_df.selectExpr(
        "server", "least(own, other) AS first", "greatest(own, other) AS last"
    )
    return telemetry.during("captures", time_ranges_df)


def stream_request_deltas(
    requests_df: DataFrame, telemetry: Telemetry, target: str, every: str | None = None
) -> Store:
    """Write one row to ``request_deltas`` for each pair of streamed samples in adjacent captures.

    Samples are persisted in ``request_samples``, so a delta is written once both have arrived, in either order.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_samples_df = txn.insert_new(
            SAMPLES_TABLE,
            drop_repeats(batch_df, REQUEST_KEY),
            REQUEST_KEY,
            time="captured_at",
            origin=batch_df,
        )
        capture_keys_df = new_samples_df.selectExpr(*CAPTURE_KEY).distinct()
        affected_links_df = _explode_link_endpoints(
            get_previous_captures(
                _get_adjacent_captures(telemetry.reopened(), capture_keys_df)
            )
        ).join(capture_keys_df, CAPTURE_KEY)
        with cached(affected_links_df.selectExpr("link.*").distinct()) as links_df:
            endpoints_df = _explode_link_endpoints(links_df)
            samples_df = txn.read_around(
                SAMPLES_TABLE, endpoints_df, _DAY_PARTITION_EXPR, "captured_at"
            ).join(endpoints_df, CAPTURE_KEY, "left_semi")
            txn.insert_new(
                DELTAS_TABLE,
                request_deltas(samples_df, links_df),
                REQUEST_KEY,
                time="captured_at",
                origin=links_df,
            )

    counters_df = requests_df.selectExpr(
        *REQUEST_KEY, "start_time", *REQUEST_DELTAS.values()
    )
    return run_stream(counters_df, DELTAS_TABLE, target, process_batch, every)


def counter_deltas_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream requests from a landing directory and return their counter deltas between consecutive captures."""
    requests_df = stream_table(spark, "requests", table_glob(source, "requests"))
    target = target or new_scratch_path(spark, "deltas")
    return stream_request_deltas(
        requests_df, Telemetry.open(spark, source), target, every
    ).read(DELTAS_TABLE)
