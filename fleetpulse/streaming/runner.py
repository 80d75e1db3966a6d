"""Write a file stream to a store, with one atomic transaction per micro-batch."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from fleetpulse.sources.files import create_empty_df
from fleetpulse.sources.store import Transaction, Store


def run_stream(
    stream_df: DataFrame,
    name: str,
    target: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    every: str | None = None,
) -> Store:
    """Call ``process_batch`` on each micro-batch, resuming from the checkpoint under ``target``.

    By default, the stream processes all available files and returns. If ``every`` is a trigger interval such as
    ``"1 minute"``, it polls for new files until stopped. ``process_batch`` must be idempotent, because a batch
    committed just before shutdown is replayed on restart.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with Store(batch_df.sparkSession, target).load() as txn:
            process_batch(txn, batch_df)

    store = Store(stream_df.sparkSession, target)
    query = (
        stream_df.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{store.root}/checkpoints/{name}")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not store.current().tables:
        # No files have arrived yet. Write an empty batch to create the tables so that reads still succeed.
        write_batch(create_empty_df(stream_df.sparkSession, stream_df.schema), 0)
    return store
