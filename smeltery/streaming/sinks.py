"""Helpers for running streaming queries with exactly-once semantics.

On restart, Spark replays the last micro-batch with the same rows. Writes are idempotent: each batch
tags all its writes with a label, and a table skips any label that it has already committed.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from smeltery.storage.warehouse import Warehouse

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls `write_batch` with each micro-batch of `df` and its label.

    `interval` is a processing-time trigger interval, such as "5 minutes".
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        df.writeStream.outputMode(output_mode)
        .foreachBatch(
            lambda batch, batch_id: write_batch(batch, f"{name}-{batch_id:010d}")
        )
        .option("checkpointLocation", warehouse.checkpoint_path(name))
        .trigger(**trigger)
        .start()
    )


@contextmanager
def reused(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache the batch for reuse across several writes, and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Use the RocksDB state store for streams started in this context, unless a provider is set."""
    if spark.conf.get(_STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(_STATE_STORE_SETTING)
