"""Streams that keep tables up to date: the key-value store's state, the route cache,
and validated account records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroute.operators.changelog import live_history, replay_rows
from careroute.operators.routing import LEG, usable_routes
from careroute.session import materialized
from careroute.sinks.keyed_table import read_keyed, write_changes
from careroute.sources import records as REC
from careroute.streaming.common import batch_folder_writer, read_batches, run_until_caught_up

KV_BUCKETS = 64
LOG_COLUMNS = ("seq", "op", "key", "value")
STATE_SCHEMA = "key string, kind string, string_value string, counter bigint, items array<string>"
CACHE_SCHEMA = (
    "from_lat double, from_lng double, to_lat double, to_lng double, distance bigint, "
    "travel_time_s bigint, fetched_at timestamp, neg_id bigint"
)


def _bucket(key_col):
    return F.pmod(F.xxhash64(key_col), F.lit(KV_BUCKETS)).cast("int")


def kv_state_batch(spark: SparkSession, root: str):
    """``foreachBatch`` function maintaining the key-value state under ``root``.

    Each batch is appended to a command log partitioned by key bucket (idempotently, by
    batch id).  Keys the batch touches are replayed from their whole logged history, so
    commands of a key that arrive in several batches and out of ``seq`` order still apply
    in ``seq`` order.  Only the state of these keys is written, not that of the others.
    """
    log_root, state_root = f"{root}/log", f"{root}/state"

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(*LOG_COLUMNS).withColumn("bucket", _bucket(F.col("key")))
        rows.write.mode("overwrite").partitionBy("bucket").parquet(f"{log_root}/batch_id={batch_id}")
        touched = rows.select("key", "bucket").distinct().checkpoint()
        buckets = [r[0] for r in touched.select("bucket").distinct().collect()]
        if not buckets:
            return
        log = spark.read.parquet(log_root).where(F.col("bucket").isin(buckets)).select(*LOG_COLUMNS)
        history = log.join(touched.select("key"), "key", "left_semi")
        replayed = materialized(replay_rows(live_history(history.dropDuplicates(["seq"]))), "kv_replayed")
        gone = touched.select("key").join(replayed, "key", "left_anti")
        write_changes(replayed, state_root, ["key"], removed=gone)

    return apply


def maintain_kv_state(log_stream: DataFrame, root: str, checkpoint: str) -> DataFrame:
    spark = log_stream.sparkSession
    run_until_caught_up(log_stream.writeStream.foreachBatch(kv_state_batch(spark, root)), checkpoint)
    state = read_keyed(spark, f"{root}/state", ["key"])
    return state if state is not None else spark.createDataFrame([], STATE_SCHEMA)


def merge_routes(cache: DataFrame | None, responses: DataFrame) -> DataFrame:
    """Merge the usable answers among ``responses`` into a cache of one answer per leg:
    latest ``fetched_at`` wins, ties to the smallest ``response_id``.  A grouped max, so
    order-free and idempotent; unusable answers never enter."""
    fresh = usable_routes(responses).select(
        *LEG, "distance", "travel_time_s", "fetched_at", (-F.col("response_id")).alias("neg_id")
    )
    rows = fresh if cache is None else cache.unionByName(fresh)
    best = F.max(F.struct("fetched_at", "neg_id", "distance", "travel_time_s"))
    return rows.groupBy(*LEG).agg(best.alias("b")).select(
        *LEG,
        F.col("b.distance").alias("distance"),
        F.col("b.travel_time_s").alias("travel_time_s"),
        F.col("b.fetched_at").alias("fetched_at"),
        F.col("b.neg_id").alias("neg_id"),
    )


def maintain_route_cache(responses: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Upsert each micro-batch of routing answers into the cache at ``root``.

    Only legs that the batch has answers for are written."""
    spark = responses.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        cache, answered = read_keyed(spark, root, LEG), usable_routes(batch).select(*LEG).distinct()
        known = None if cache is None else cache.join(answered, list(LEG), "left_semi")
        write_changes(merge_routes(known, batch), root, LEG)

    run_until_caught_up(responses.writeStream.foreachBatch(apply), checkpoint)
    cache = read_keyed(spark, root, LEG)
    if cache is None:
        cache = spark.createDataFrame([], CACHE_SCHEMA)
    return cache.drop("neg_id")


def validate_account_stream(records: DataFrame, root: str, checkpoint: str) -> tuple[DataFrame, DataFrame]:
    """Validate arriving account records batch by batch into ``root/valid`` (typed, nested)
    and ``root/quarantine``; each batch lands once, by batch id."""
    spark = records.sparkSession

    def apply(batch: DataFrame, batch_id: int) -> None:
        checked = REC.validate_accounts(batch).checkpoint()
        REC.typed_accounts(checked).write.mode("overwrite").parquet(f"{root}/valid/batch_id={batch_id}")
        REC.quarantine(checked).write.mode("overwrite").parquet(f"{root}/quarantine/batch_id={batch_id}")

    run_until_caught_up(records.writeStream.foreachBatch(apply), checkpoint)
    return read_batches(spark, f"{root}/valid"), read_batches(spark, f"{root}/quarantine")
