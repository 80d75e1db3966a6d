"""Run NumPy and Arrow code inside Spark tasks, with size limits on batches and broadcast models."""

import pickle
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A task's working arrays are about 20x its batch size, so this keeps a Python worker within a few hundred MB.
BATCH_BYTES = 2 * 2**20
MAX_BROADCAST_BYTES = 128 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Sequence], input_col: Column, output_ddl: str
) -> DataFrame:
    """Add the columns in ``output_ddl``, computed by applying ``func`` to Arrow arrays of ``input_col``.

    Existing columns with the same names are replaced. Only ``input_col`` is sent to the Python worker.
    """
    broadcast_func = _configure_and_broadcast(df.sparkSession, func)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_columns(values: pa.Array) -> pa.Array:
        return _to_record_batch(
            broadcast_func.value(values), arrow_schema
        ).to_struct_array()

    passthrough_cols = [
        f"`{name.replace('`', '``')}`"
        for name in df.columns
        if name.lower() not in schema.names
    ]
    # The generator blocks predicate pushdown on the output columns, which would otherwise evaluate the UDF twice.
    return df.select(*passthrough_cols, inline(array(compute_columns(input_col))))


def map_batches(
    df: DataFrame, func: Callable[..., Sequence], output_ddl: str
) -> DataFrame:
    """Apply ``func`` to the columns of each Arrow batch, producing any number of rows with schema ``output_ddl``."""
    broadcast_func = _configure_and_broadcast(df.sparkSession, func)
    schema = StructType.fromDDL(output_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(broadcast_func.value(*batch.columns), arrow_schema)
            for batch in batches
        )

    return df.mapInArrow(process_batches, schema)


class _PickledPayload:
    """Unpickles to its payload. Broadcasts use standard pickle, which would try to import our classes on executors."""

    def __init__(self, payload: bytes):
        self.payload = payload

    def __reduce__(self):
        return pickle.loads, (self.payload,)


def _configure_and_broadcast(spark: SparkSession, func: Callable) -> Broadcast:
    """Broadcast ``func`` with its model, and cap the Arrow batch size unless the session already sets a limit.

    Each Python worker loads a broadcast once and reuses it, including its caches, for later tasks.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    payload = cloudpickle.dumps(func)
    if len(payload) > MAX_BROADCAST_BYTES:
        raise ValueError(
            f"a model of {len(payload):,} bytes is too large to broadcast; lower its size parameters"
        )
    return spark.sparkContext.broadcast(_PickledPayload(payload))


def _to_record_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )
        for values, data_type in zip(columns, schema.types, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)
