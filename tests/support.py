"""Test helpers for converting rows between Python, Spark, Parquet and DuckDB, and for comparing results."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetpulse import plain_sql
from fleetpulse.sources.schemas import SCHEMAS
from fleetpulse.sources.store import Store


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows``. ``schema`` is a DDL string or a landing table name; missing fields are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    )


def frame(schema: str, rows: list[dict] | list[tuple]) -> DataFrame:
    """Build a DataFrame from dicts or tuples, using ``make_arrow_table``."""
    column_names = StructType.fromDDL(SCHEMAS.get(schema, schema)).names
    records = [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]
    return SparkSession.active().createDataFrame(make_arrow_table(schema, records))


def write_landing_file(source: Path, table: str, rows: list[dict] | pa.Table) -> Path:
    """Atomically add a Parquet file to a landing table, so a running stream never reads a partial file."""
    table_dir = source / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    path = table_dir / f"{len(list(table_dir.iterdir())):03d}.parquet"
    temp_path = path.with_name(f".{path.stem}")
    pq.write_table(
        rows if isinstance(rows, pa.Table) else make_arrow_table(table, rows), temp_path
    )
    return temp_path.rename(path)


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given SQL expressions (default: all columns) as tuples in row order, or scalars if one is given."""
    rows = [
        tuple(record.values())
        for record in collect_records(df.selectExpr(*columns) if columns else df)
    ]
    return [value for (value,) in rows] if len(columns) == 1 else rows


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Collect ``columns`` into a dict indexed by ``key``, which must be unique."""
    rows = values(df, key, *columns)
    rows_by_key = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def run_duckdb_query(source: str | Path, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a landing directory."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(source) / f"{table}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(query).to_arrow_table()


def run_reference_sql(source: str | Path, report_name: str) -> pa.Table:
    """Run a report's reference SQL in DuckDB."""
    return run_duckdb_query(source, plain_sql.statement(report_name))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both inputs have the same columns and rows, counting duplicates and ignoring row order."""
    actual, expected = (
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_counts, expected_counts = (
        Counter(tuple(row.values()) for row in table.to_pylist())
        for table in (actual, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus: {str(unexpected[:2])[:900]}\nmissing: {str(missing[:2])[:900]}"


def get_physical_plan(df: DataFrame):
    """Return the initial physical plan of ``df``, before adaptive query execution modifies it."""
    plan = df._jdf.queryExecution().executedPlan()
    return plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan


def get_shuffled_columns(plan) -> list[set[str]]:
    """Return the column names of each shuffle in a physical plan, from the root down."""
    children = plan.children()
    child_shuffles = [
        columns
        for n in range(children.size())
        for columns in get_shuffled_columns(children.apply(n))
    ]
    return [set(plan.schema().fieldNames())] * (
        plan.nodeName() == "Exchange"
    ) + child_shuffles


@contextmanager
def executed_plans() -> Iterator[list]:
    """Capture the physical plan of every DataFrame checkpointed or written to Parquet within the block."""
    plans = []
    df_class = type(SparkSession.active().range(0))
    original_checkpoint = df_class.checkpoint
    original_parquet = DataFrameWriter.parquet

    def checkpoint_spy(df: DataFrame) -> DataFrame:
        plans.append(get_physical_plan(df))
        return original_checkpoint(df)

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_parquet(writer, path)

    with mock.patch.object(df_class, "checkpoint", checkpoint_spy), mock.patch.object(
        DataFrameWriter, "parquet", parquet_spy
    ):
        yield plans


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session configs. On exit they revert to their defaults, not their previous values."""
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in changed:
            spark.conf.unset(name)


@contextmanager
def stopped(after_publishing: bool = False) -> Iterator[None]:
    """Inject a failure into the block's first load once its files are written, just before or after it is published."""
    original_load = Store.load

    @contextmanager
    def failing_load(store: Store):
        with original_load(store) as pending:
            yield pending
            if not after_publishing:
                raise InterruptedError("stopped on purpose")
        raise InterruptedError("stopped on purpose")

    with mock.patch.object(Store, "load", failing_load), pytest.raises(
        Exception, match="stopped on purpose"
    ):
        yield
