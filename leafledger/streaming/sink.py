"""Publish each micro-batch of a stream exactly once."""

from __future__ import annotations

from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from leafledger.runtime import materialize, scratch_scope
from leafledger.sources.warehouse import Changes, Release, Warehouse

BatchHandler = Callable[[Release, DataFrame], Changes]

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_start_lock = Lock()


def publish_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    preprocess: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> DataStreamWriter:
    """Return an unstarted writer that publishes the changes from ``handler`` for each batch.

    Each batch is transformed by ``preprocess`` and materialized, so it is read only once. The batch
    id is committed with the changes, so a batch replayed after a restart is detected and skipped.
    """
    last_batch_key = f"last_batch:{name}"

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(warehouse.spark):
            # Compute replayed batches too, or stateful operators would not commit their state.
            # Read the result in the warehouse's session, since the stream's may have AQE disabled.
            df = materialize(preprocess(batch_df), name, reader=warehouse.spark)
            base = warehouse.current()
            if batch_id > base.marks.get(last_batch_key, -1):
                warehouse.publish_changes(
                    base, handler(base, df) | Changes(marks={last_batch_key: batch_id})
                )

    writer = stream_df.writeStream.outputMode("update").foreachBatch(publish_batch)
    return writer.option("checkpointLocation", f"{warehouse.root}/streams/{name}")


def start(writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with the RocksDB state store, unless the session configures its own provider.

    Without a watermark, state grows unbounded, and Spark's default store keeps it on the heap.
    """
    conf = SparkSession.active().conf
    with _start_lock:
        if conf.get(_STATE_STORE, None):
            return writer.start()
        conf.set(_STATE_STORE, _ROCKSDB_PROVIDER)
        try:
            return writer.start()
        finally:
            conf.unset(_STATE_STORE)


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the last run, then stop."""
    start(writer.trigger(availableNow=True)).awaitTermination()
