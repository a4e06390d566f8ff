"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

_DEFAULT_PROVIDER = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, checkpointed) rather than on the JVM
    heap, unless the session already chose a provider.  De-duplication state grows with the
    number of distinct keys, which heap-held state would not survive at scale."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, _DEFAULT_PROVIDER) == _DEFAULT_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def run_until_caught_up(writer, checkpoint: str) -> StreamingQuery:
    """Start ``writer`` with ``checkpoint``, process everything available, and stop.

    A later call with the same checkpoint resumes after the last committed batch.
    """
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def batch_folder_writer(root: str, build: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function that writes each micro-batch to ``root/batch_id=N``.

    The folder is overwritten when a batch is replayed after a failure, so every batch
    lands exactly once; readers of ``root`` see the union of all batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        out = build(batch) if build else batch
        out.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")

    return write


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """Every batch written by ``batch_folder_writer`` (without the batch column)."""
    reader = spark.read
    try:
        return reader.parquet(root).drop("batch_id")
    except Exception:
        if schema is None:
            raise
        return spark.createDataFrame([], schema)
