"""Parquet output tables with atomic commits.

Spark's built-in append and overwrite can leave partial output when a job fails. Here every write goes to a
new directory, and a transaction becomes visible only when a small manifest listing the active directories is
renamed into place::

    <root>/tables/<table>/<write id>/part=<partition>/*.parquet
    <root>/manifests/<version>.json

Files are never modified or deleted, so readers of earlier versions are unaffected. ``Store.unused_folders`` lists
replaced and expired directories for the storage owner to clean up; manifests must not be deleted. A store
supports one writer at a time.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Iterator
from contextlib import closing, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, unix_micros
from pyspark.sql.types import StructType

from fleetpulse.cluster import cached
from fleetpulse.functions.times import utc_date
from fleetpulse.sources.files import exact_pattern, create_empty_df, read_files

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"


class ConcurrentWriteError(RuntimeError):
    """Another writer committed first. None of this transaction's changes are visible, so it is safe to retry."""


class Snapshot:
    """A view of the store's tables at one manifest version."""

    def __init__(self, spark: SparkSession, root: str, number: int, tables: dict):
        self.spark = spark
        self.root = root
        self.number = number
        self.tables = tables

    def partitions(self, table: str) -> list[str]:
        """Return the names of the table's non-empty partitions."""
        return sorted(self._folders(table))

    def paths(self, table: str, partitions: Iterable[str] | None = None) -> list[str]:
        """Return the table's Parquet directories, optionally limited to ``partitions``."""
        folders = self._folders(table)
        selected = (
            folders.keys() if partitions is None else folders.keys() & set(partitions)
        )
        return [
            f"{self.root}/{folder}"
            for partition in sorted(selected)
            for folder in folders[partition]
        ]

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table, optionally limited to ``partitions``. Other partitions are pruned before file listing."""
        return self._read_paths(table, self.paths(table, partitions))

    def read_around(
        self, table: str, df: DataFrame, partition_by: str, time: str | None = None
    ) -> DataFrame:
        """Read the partitions present in ``df``, optionally filtered to its ``time`` range in each partition."""
        if time is None:
            return self.read(table, get_partition_names(df, partition_by))
        by_partition = df.groupBy(expr(_partition_name_sql(partition_by)))
        time_ranges = by_partition.agg(
            unix_micros(F.min(time)), unix_micros(F.max(time))
        ).collect()
        predicates = [
            f"{time} BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
            for partition, start, end in time_ranges
            if start is not None and partition in self._folders(table)
        ]
        return self.read(table, [row[0] for row in time_ranges]).where(
            " OR ".join([*predicates, f"{time} IS NULL"])
        )

    def _folders(self, table: str) -> dict[str, list[str]]:
        if table not in self.tables:
            raise LookupError(f"{self.root} has no table {table!r}")
        return self.tables[table]["folders"]

    def _read_paths(self, table: str, paths: list[str]) -> DataFrame:
        schema = StructType.fromJson(self.tables[table]["schema"])
        return (
            read_files(self.spark, schema, [*map(exact_pattern, paths)])
            if paths
            else create_empty_df(self.spark, schema)
        )


class Transaction(Snapshot):
    """The next, uncommitted version of a store. Reads include the transaction's own writes.

    ``partition_by`` is a low-cardinality SQL expression, such as a date. Every write to a table must use
    the same expression.
    """

    def create(self, table: str, schema: StructType) -> None:
        """Create the table if it does not exist; otherwise validate that its column names and types match."""
        nullable_schema = schema.toNullable()
        metadata = self.tables.setdefault(
            table, {"schema": nullable_schema.jsonValue(), "folders": {}}
        )
        if (
            StructType.fromJson(metadata["schema"]).simpleString()
            != nullable_schema.simpleString()
        ):
            raise ValueError(
                f"table {table!r} at {self.root} has other columns than {nullable_schema.simpleString()}"
            )

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        *,
        rebalance: bool = True,
    ) -> DataFrame:
        """Append ``df`` and return its rows read back from storage, which truncates their lineage.

        Disabling ``rebalance`` avoids the shuffle, but each task writes a file to every partition it has rows for.
        """
        self.create(table, df.schema)
        output_df = df.withColumn(
            _PARTITION_COLUMN,
            expr(_partition_name_sql(partition_by or f"'{_DEFAULT_PARTITION}'")),
        )
        # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
        new_folders = self._write(
            table,
            (
                output_df.hint("rebalance", _PARTITION_COLUMN)
                if partition_by and rebalance
                else output_df
            ),
        )
        for partition, folder in new_folders.items():
            self._folders(table).setdefault(partition, []).append(folder)
        return self._read_paths(
            table, [f"{self.root}/{folder}" for folder in new_folders.values()]
        )

    def drop_partitions(self, table: str, partitions: Iterable[str]) -> None:
        """Drop the given partitions from the table."""
        for partition in partitions:
            self._folders(table).pop(partition, None)

    def overwrite(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the whole table and return its rows read back from storage."""
        self.tables.pop(table, None)
        return self.append(table, df, partition_by)

    def append_each(
        self,
        tables: dict[str, list[str]],
        df: DataFrame,
        table_expr: str,
        partition_by: str = f"'{_DEFAULT_PARTITION}'",
    ) -> None:
        """Append to multiple tables in a single pass over ``df``, without a shuffle.

        ``tables`` maps table names to their columns. The SQL expression ``table_expr`` gives each row's
        destination table; rows where it is null are dropped.
        """
        for table, column_names in tables.items():
            self.create(table, StructType([df.schema[name] for name in column_names]))
        columns = dict.fromkeys(
            column for column_names in tables.values() for column in column_names
        )
        routed_df = df.selectExpr(
            *columns,
            f"{table_expr} || '.' || {_partition_name_sql(partition_by)} AS {_PARTITION_COLUMN}",
        )
        for routing_key, folder in self._write(
            next(iter(tables)), routed_df.where(f"{_PARTITION_COLUMN} IS NOT NULL")
        ).items():
            table, _, partition = routing_key.partition(".")
            self._folders(table).setdefault(partition, []).append(folder)

    def overwrite_each(
        self, tables: dict[str, list[str]], df: DataFrame, table_expr: str
    ) -> None:
        """Overwrite multiple tables, routing rows as in ``append_each``."""
        for table in tables:
            self.tables.pop(table, None)
        self.append_each(tables, df, table_expr)

    def insert_new(
        self,
        table: str,
        df: DataFrame,
        keys: list[str],
        partition_by: str | None = None,
        *,
        time: str | None = None,
        origin: DataFrame | None = None,
    ) -> DataFrame:
        """Insert the rows whose key is not already in the table, and return the inserted rows.

        The table is partitioned by ``partition_by``, defaulting to the UTC date of the ``time`` column. Rows with the
        same key must have the same partition and time. The key lookup scans only the partitions and time ranges in
        ``df``, so its cost scales with the batch size rather than the table's history. ``df`` is cached to compute
        those bounds, unless ``origin`` provides a DataFrame that covers them and is cheaper to scan.
        """
        if not (partition_by or time):
            raise ValueError(
                "give partition_by or time, so that the search for stored keys is bounded"
            )
        partition_by = partition_by or utc_date(time)
        self.create(table, df.schema)
        if not self.partitions(table):
            return self.append(table, df, partition_by)
        with cached(df) if origin is None else nullcontext(origin) as bounds_df:
            existing_df = self.read_around(table, bounds_df, partition_by, time)
            return self.append(
                table, anti_join_null_safe(df, existing_df, keys), partition_by
            )

    def merge(
        self,
        table: str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        partition_by: str | None = None,
    ) -> None:
        """Rewrite the partitions present in ``df`` by applying ``merge_fn`` to the union of existing and new rows."""
        self.create(table, df.schema)
        affected_partitions = self.partitions(table)
        if affected_partitions and partition_by:
            affected_partitions = get_partition_names(df, partition_by)
        merged_df = merge_fn(self.read(table, affected_partitions).unionByName(df))
        self.drop_partitions(table, affected_partitions)
        self.append(table, merged_df, partition_by)

    def compact(self, table: str) -> None:
        """Compact each partition that spans multiple directories into one directory of well-sized files."""
        for partition, folders in self._folders(table).items():
            if len(folders) > 1:
                partition_df = self.read(table, [partition]).withColumn(
                    _PARTITION_COLUMN, lit(partition)
                )
                folders[:] = self._write(table, partition_df.hint("rebalance")).values()

    def _write(self, table: str, df: DataFrame) -> dict[str, str]:
        """Write ``df`` to a new directory and return a mapping of partition value to subdirectory."""
        folder = f"tables/{table}/{uuid.uuid4().hex}"
        df.write.partitionBy(_PARTITION_COLUMN).parquet(f"{self.root}/{folder}")
        subfolders = _FileSystem(self.spark, self.root).names(
            f"{folder}/{_PARTITION_COLUMN}=*"
        )
        return {subfolder.rpartition("=")[2]: subfolder for subfolder in subfolders}


class Store:
    """Versioned tables under one root directory, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = _FileSystem(spark, self.root)

    def current(self) -> Snapshot:
        """Return the latest committed snapshot. Version 0 has no tables.

        Version numbers are contiguous, so an exponential search finds the latest without a directory listing.
        """
        upper_bound = 1
        while self._files.exists(_manifest_path(upper_bound)):
            upper_bound *= 2
        version = bisect_left(
            range(1, upper_bound),
            True,
            key=lambda candidate: not self._files.exists(_manifest_path(candidate)),
        )
        tables = (
            json.loads(self._files.read_text(_manifest_path(version)))
            if version
            else {}
        )
        return Snapshot(self.spark, self.root, version, tables)

    def read(self, table: str, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the table's committed rows, optionally limited to ``partitions``."""
        return self.current().read(table, partitions)

    @contextmanager
    def load(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically across all tables. Nothing is committed if the block raises."""
        snapshot = self.current()
        txn = Transaction(self.spark, self.root, snapshot.number + 1, snapshot.tables)
        yield txn
        if not self._files.publish(_manifest_path(txn.number), json.dumps(txn.tables)):
            raise ConcurrentWriteError(
                f"version {txn.number} of {self.root} was published by another writer"
            )

    def unused_folders(self) -> list[str]:
        """List directories left by replaced, expired or interrupted writes. Call only when no transaction is open."""
        snapshot = self.current()
        active_paths = {
            path for table in snapshot.tables for path in snapshot.paths(table)
        }
        active_write_paths = {path.rsplit("/", 1)[0] for path in active_paths}
        candidates = []
        for write_folder in self._files.names("tables/*/*"):
            if f"{self.root}/{write_folder}" in active_write_paths:
                candidates += self._files.names(f"{write_folder}/{_PARTITION_COLUMN}=*")
            else:
                candidates.append(write_folder)
        return sorted({f"{self.root}/{folder}" for folder in candidates} - active_paths)


def get_partition_names(df: DataFrame, partition_by: str) -> list[str]:
    """Return the distinct partition names for the rows in ``df``."""
    return [
        name
        for (name,) in df.selectExpr(_partition_name_sql(partition_by))
        .distinct()
        .collect()
    ]


def anti_join_null_safe(
    df: DataFrame, existing_df: DataFrame, keys: list[str]
) -> DataFrame:
    """Return the rows of ``df`` whose key is not in ``existing_df``, using null-safe equality."""
    join_condition = " AND ".join(f"new.{key} <=> old.{key}" for key in keys)
    return df.alias("new").join(
        existing_df.select(*keys).distinct().alias("old"),
        expr(join_condition),
        "left_anti",
    )


def _manifest_path(number: int) -> str:
    return f"manifests/{number:012d}.json"


def _partition_name_sql(partition_by: str) -> str:
    return f"coalesce(string({partition_by}), 'none')"


class _FileSystem:
    """A minimal Hadoop FileSystem wrapper that takes paths relative to the store root."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        self._root = root
        self._system = self._new_path(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _path(self, relative_path: str):
        return self._new_path(f"{self._root}/{relative_path}")

    def exists(self, relative_path: str) -> bool:
        return self._system.exists(self._path(relative_path))

    def names(self, pattern: str) -> list[str]:
        depth = pattern.count("/") + 1
        glob = self._new_path(f"{exact_pattern(self._root)}/{pattern}")
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in self._system.globStatus(glob)
        ]

    def read_text(self, relative_path: str) -> str:
        with closing(self._system.open(self._path(relative_path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, relative_path: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if it already exists."""
        temp_path = self._path(f"{relative_path}.{uuid.uuid4().hex}.draft")
        final_path = self._path(relative_path)
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        return not self._system.exists(final_path) and self._system.rename(
            temp_path, final_path
        )
