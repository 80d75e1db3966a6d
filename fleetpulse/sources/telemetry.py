"""A single entry point for reading a fleet's landing tables."""

from collections.abc import Callable, Iterable
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import pairwise
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, unix_micros
from pyspark.sql.types import StructType

from fleetpulse.functions.times import utc_date
from fleetpulse.sources.files import create_empty_df, read_table, table_path
from fleetpulse.sources.schemas import SCHEMAS, VIEW_SCHEMAS
from fleetpulse.sources.store import Store

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)

# Timestamp column used to load each table incrementally. The plan cache, query plans and catalog have none.
LOAD_TIME_COLUMNS = {
    "event_log": "landed_at",
    "ddl_messages": "landed_at",
    "captures": "captured_at",
    **dict.fromkeys(VIEW_SCHEMAS, "captured_at"),
}

# A landing table may be partitioned by the UTC date of its load time, in directories such as ``day=2024-03-10``.
DAY_PARTITION = "day"


class Telemetry:
    """The landing tables as DataFrames, without deduplication.

    Tables are loaded lazily on first access, so only the tables that a job uses need to exist.
    """

    event_log: DataFrame
    ddl_messages: DataFrame
    captures: DataFrame
    processes: DataFrame
    sessions: DataFrame
    requests: DataFrame
    tasks: DataFrame
    lock_requests: DataFrame
    ring_records: DataFrame
    buffer_pages: DataFrame
    plan_cache: DataFrame
    db_catalog: DataFrame
    query_plans: DataFrame
    server_details: DataFrame

    def __init__(self, spark: SparkSession, loader: Callable[[str], DataFrame]):
        """``loader`` returns the DataFrame for a table name, e.g. ``spark.table`` for catalog tables."""
        self.spark = spark
        self._load = loader
        self._opened = cache(lambda table: loader(table).drop(DAY_PARTITION))

    def __getattr__(self, table: str) -> DataFrame:
        if table not in SCHEMAS:
            raise AttributeError(table)
        return self._opened(table)

    @classmethod
    def open(
        cls, spark: SparkSession, source: "Source", file_format: str = "parquet"
    ) -> "Telemetry":
        """Open the landing tables at ``<source>/<table>.<file_format>``. A ``Telemetry`` source is returned as is."""
        if isinstance(source, Telemetry):
            return source
        return cls(
            spark,
            lambda table: read_table(
                spark, table, table_path(source, table, file_format), file_format
            ),
        )

    @classmethod
    def empty(cls, spark: SparkSession) -> Self:
        """Create an instance with empty tables, for resolving a report's schema without reading data."""
        return cls(spark, lambda table: create_empty_df(spark, SCHEMAS[table]))

    def reopened(self) -> Self:
        """Return a refreshed copy that includes files added since the tables were first loaded."""
        return type(self)(self.spark, self._load)

    def replace(self, **overrides: DataFrame) -> Self:
        """Return a copy with the named tables replaced by the given DataFrames."""
        if unknown_tables := overrides.keys() - SCHEMAS.keys():
            raise ValueError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
        return type(self)(
            self.spark,
            lambda table: overrides[table] if table in overrides else self._load(table),
        )

    def with_database(self, database: str) -> Self:
        """Return a copy that reads tables from the catalog ``database``, falling back to the current source."""
        if not self.spark.catalog.databaseExists(database):
            raise ValueError(f"the catalog has no database {database!r}")

        def load_table(table: str) -> DataFrame:
            qualified_name = f"{database}.{table}"
            return (
                self.spark.table(qualified_name)
                if self.spark.catalog.tableExists(qualified_name)
                else self._load(table)
            )

        return type(self)(self.spark, load_table)

    def with_stored(
        self, target: str, since: datetime | None = None, until: datetime | None = None
    ) -> Self:
        """Return a copy that uses the event log or views written to the store at ``target`` by an ingestion job.

        For those tables, only the date partitions from ``since`` through ``until`` are read.
        """
        store = Store(self.spark, target)
        if SCHEMAS.keys().isdisjoint(store.current().tables):
            raise ValueError(f"{target} holds no loaded event log or view")
        start_date, end_date = _get_date_bounds(since, until)

        def load_table(table: str) -> DataFrame:
            snapshot = store.current()
            if table not in snapshot.tables:
                return self._load(table)
            partitions = [
                day
                for day in snapshot.partitions(table)
                if start_date <= day <= end_date
            ]
            return snapshot.read(table, partitions).select(
                StructType.fromDDL(SCHEMAS[table]).names
            )

        return type(self)(self.spark, load_table)

    def between(
        self, since: datetime | None = None, until: datetime | None = None
    ) -> Self:
        """Return a copy filtered to load times from ``since`` (inclusive) to ``until`` (exclusive).

        Captures are never split. The filters are pushed down to the file scans and prune date partitions.
        Naive datetimes are treated as UTC.
        """

        def load_table(table: str) -> DataFrame:
            df = self._load(table)
            if table not in LOAD_TIME_COLUMNS:
                return df
            if since:
                df = df.where(col(LOAD_TIME_COLUMNS[table]) >= to_utc(since))
            if until:
                df = df.where(col(LOAD_TIME_COLUMNS[table]) < to_utc(until))
            if DAY_PARTITION in df.columns:
                df = df.where(
                    col(DAY_PARTITION).between(*_get_date_bounds(since, until))
                )
            return df

        return type(self)(self.spark, load_table)

    def during(self, table: str, time_ranges_df: DataFrame) -> DataFrame:
        """Filter ``table`` to ``time_ranges_df`` (``server``, ``first``, ``last``) using predicate pushdown.

        Ranges that start on the same day are merged so that only one row per day is collected to the driver.
        The result may therefore include rows outside the requested ranges.
        """
        agg_exprs = (
            unix_micros(F.min("first")),
            unix_micros(F.max("last")),
            collect_set("server"),
        )
        daily_ranges = (
            time_ranges_df.groupBy(expr(utc_date("first"))).agg(*agg_exprs).collect()
        )
        bounds = [
            (f"timestamp_micros({start})", f"timestamp_micros({end})")
            for day, start, end, _ in daily_ranges
            if day
        ]
        df = self._load(table).where(
            col("server").isin(
                sorted({server for row in daily_ranges for server in row[-1]})
            )
        )
        if DAY_PARTITION in df.columns:
            df = df.where(
                _build_range_predicate(
                    DAY_PARTITION, [map(utc_date, pair) for pair in bounds]
                )
            ).drop(DAY_PARTITION)
        return df.where(_build_range_predicate(LOAD_TIME_COLUMNS[table], bounds))

    def time_span(self, table: str) -> tuple[datetime, datetime]:
        """Return the table's minimum and maximum load time, or the Unix epoch for both if it is empty."""
        time_column = LOAD_TIME_COLUMNS[table]
        min_micros, max_micros = (
            self._opened(table)
            .selectExpr(
                f"unix_micros(min({time_column}))", f"unix_micros(max({time_column}))"
            )
            .first()
        )
        return _EPOCH + timedelta(microseconds=min_micros or 0), _EPOCH + timedelta(
            microseconds=max_micros or 0
        )

    def split(self, table: str, num_batches: int) -> list[Self]:
        """Split all the telemetry into consecutive batches that evenly divide the time range of ``table``."""
        if num_batches < 1:
            raise ValueError("loads must be at least 1")
        start, end = self.time_span(table)
        boundaries = [
            start + (end - start) * i / num_batches for i in range(1, num_batches)
        ]
        return [
            self.between(since, until)
            for since, until in pairwise([None, *boundaries, None])
        ]


# Report input: a landing directory path, or an existing (possibly filtered) Telemetry instance.
Source = str | Telemetry


def to_utc(timestamp: datetime) -> datetime:
    """Convert ``timestamp`` to UTC. Naive datetimes are treated as UTC."""
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _build_range_predicate(column: str, bounds: list[Iterable[str]]) -> str:
    return (
        " OR ".join(f"{column} BETWEEN {start} AND {end}" for start, end in bounds)
        or "false"
    )


def _get_date_bounds(since: datetime | None, until: datetime | None) -> tuple[str, str]:
    """Return the start and end UTC dates of a time range that may be unbounded on either side."""
    return (
        to_utc(since or datetime.min).date().isoformat(),
        to_utc(until or datetime.max).date().isoformat(),
    )
