"""Streaming over arriving pair requests: de-duplication, answers, windowed counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroute.streaming.common import batch_folder_writer, read_batches, run_until_caught_up, use_rocksdb_state

REQUEST_COLUMNS = ("request_id", "patient_id", "councillor_id", "requested_at", "received_at", "channel")


def dedup_requests(requests: DataFrame, output: str, checkpoint: str) -> DataFrame:
    """Pass each request id on once into the Parquet table at ``output``.

    Streaming ``dropDuplicates`` keeps every seen id in the state store, so copies in later
    batches or after a restart are dropped; the file sink commits each batch exactly once.
    """
    use_rocksdb_state(requests.sparkSession)
    distinct = requests.select(*REQUEST_COLUMNS).dropDuplicates(["request_id"])
    run_until_caught_up(distinct.writeStream.format("parquet").option("path", output).outputMode("append"), checkpoint)
    return requests.sparkSession.read.parquet(output)


def answer_requests(requests: DataFrame, answer_batch, output: str, checkpoint: str) -> DataFrame:
    """De-duplicate arriving requests by id and append each batch's answers to ``output``.

    ``answer_batch(df)`` turns a micro-batch of distinct requests into answer rows; it joins
    against prepared, already-written dimension tables, so each batch reads only those.
    """
    use_rocksdb_state(requests.sparkSession)
    distinct = requests.select("request_id", "patient_id", "councillor_id").dropDuplicates(["request_id"])
    writer = distinct.writeStream.foreachBatch(batch_folder_writer(output, answer_batch))
    run_until_caught_up(writer, checkpoint)
    return read_batches(requests.sparkSession, output)


def hourly_counts(requests: DataFrame, lateness: str = "4 days") -> DataFrame:
    """Distinct requests per councillor and tumbling UTC hour of ``requested_at``.

    The watermark trails the greatest event time seen by ``lateness``; rows older than it
    are late and dropped, and a window is emitted once the watermark passes its end."""
    return (
        requests.select("request_id", "councillor_id", "requested_at")
        .withWatermark("requested_at", lateness)
        .dropDuplicatesWithinWatermark(["request_id"])
        .groupBy(F.window("requested_at", "1 hour").alias("w"), "councillor_id")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select("councillor_id", F.col("w.start").alias("window_start"), "requests")
    )


def count_windows(requests: DataFrame, output: str, checkpoint: str, lateness: str = "4 days") -> DataFrame:
    """Run ``hourly_counts`` in append mode into ``output`` (each window written once)."""
    use_rocksdb_state(requests.sparkSession)
    q = hourly_counts(requests, lateness).writeStream.format("parquet").option("path", output).outputMode("append")
    run_until_caught_up(q, checkpoint)
    return requests.sparkSession.read.parquet(output)


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Windows still held open in the aggregation state (not yet past the watermark).

    At the end of a bounded replay these are the windows a continuing stream would emit
    later; reading them from the checkpointed state completes the report without
    replaying any input."""
    ops = spark.read.format("state-metadata").load(checkpoint)
    agg_ops = [r.operatorId for r in ops.collect() if r.operatorName == "stateStoreSave"]
    if not agg_ops:
        return spark.createDataFrame([], "councillor_id bigint, window_start timestamp, requests bigint")
    state = spark.read.format("statestore").option("operatorId", agg_ops[0]).load(checkpoint)
    return state.select(
        F.col("key.councillor_id").alias("councillor_id"),
        F.col("key.window.start").alias("window_start"),
        F.col("value.count").alias("requests"),
    )
