"""Run a streaming query until all available input has been processed."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from firmlake.sinks.versioned import VersionedTable
from firmlake.workspace import materialize, scratch_scope

# Maximum number of input files per micro-batch.
FILES_PER_BATCH = 1000

# RocksDB state store with changelog checkpointing, so each micro-batch checkpoints only its changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available_batches(
    stream_df: DataFrame,
    table: VersionedTable,
    write_batch: Callable[[DataFrame, int], None],
) -> DataFrame:
    """Update ``table`` by calling ``write_batch`` on each micro-batch of new or changed rows, then return its contents.

    The checkpoint is stored in the table's folder. On restart, Spark replays the unfinished batch with
    the same batch ID, so ``write_batch`` must be idempotent. Each batch is materialized first, which
    evaluates stateful operators only once and gives the planner the batch's actual size.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(table.spark):
            write_batch(materialize(batch_df, table.spark), batch_id)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(materialize_and_write)
        .trigger(availableNow=True)
    )
    with _use_rocksdb_state_store(table.spark):
        query = writer.start(checkpointLocation=f"{table.path}/_progress")
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return table.read()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Default to RocksDB to keep state off-heap. Rows can arrive arbitrarily late, so state never expires."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
