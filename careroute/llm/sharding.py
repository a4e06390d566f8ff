"""Shards of equal size by range partitioning with sampled splitters.

Records are ordered by a key whose high bits are a fingerprint of the text, so equal texts
lie side by side.  A size-weighted sample of keys gives quantile boundaries; ranges that turn
out overfull are divided again.  Running sums of bytes inside the ranges, plus the ranges'
totals, then place every record.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careroute.llm.common import fresh, landed, prepare

SUB_BITS = 24


def quantile_splitters(keys: np.ndarray, ranges: int) -> np.ndarray:
    """Boundaries at the quantiles of a sorted sample.

    A boundary moves to the start of its text's keys unless that text spans several ranges.
    """
    if not len(keys):
        return keys
    cuts = keys[(np.arange(1, ranges) * len(keys)) // ranges]
    groups = cuts >> SUB_BITS
    alone = np.array([np.count_nonzero(groups == g) == 1 for g in groups], bool) if len(cuts) else np.zeros(0, bool)
    return np.unique(np.where(alone, groups << SUB_BITS, cuts))


def shard_documents(
    docs: DataFrame,
    shards: int,
    text: str = "text",
    doc_id: str = "doc_id",
    record_overhead: int = 8,
    whole_groups: float = 0.01,
    sample_per_range: int = 16,
) -> DataFrame:
    """Add ``size`` (UTF-8 bytes plus ``record_overhead``), ``shard`` and ``slot``.

    Shards hold nearly equal bytes; ``slot`` numbers a shard's records from 0 without gaps.
    Copies of one text share a shard while together they take at most ``whole_groups`` of a
    shard; larger groups are cut where a shard is full.  A null text has no bytes but its
    overhead, null ids sort first, and repeated rows each get a slot of their own.  An empty
    table gives an empty result.  Columns named size, shard or slot are replaced.
    """
    spark = docs.sparkSession
    prepare(spark)
    key, rng, row, at, piece, mid, group_col = fresh("key", "range", "row", "at", "piece", "mid", "group")
    body = F.coalesce(F.col(text), F.lit(""))
    group = F.shiftrightunsigned(F.xxhash64(body), SUB_BITS + 1)
    sub = F.xxhash64(F.lit("record"), F.col(doc_id)).bitwiseAND(F.lit((1 << SUB_BITS) - 1))
    keyed = docs.withColumns({
        "size": (F.coalesce(F.octet_length(text), F.lit(0)) + record_overhead).cast("long"),
        key: F.shiftleft(group, SUB_BITS).bitwiseOR(sub),
    })

    ranges = max(8 * shards, 4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
    chance = (F.xxhash64(F.lit("sample"), F.col(doc_id), F.col(key)).bitwiseAND(F.lit((1 << 52) - 1)) + 1) / float(1 << 52)
    # A record is drawn with a chance in proportion to its size, so the sample has about the same
    # number of keys however many records and tasks there are.
    weight = keyed.agg(F.sum("size")).first()[0] or 1
    drawn = keyed.where(-F.log(chance) / F.col("size") < sample_per_range * ranges / weight).select(key)
    sample = np.sort(np.array([r[0] for r in landed(drawn, "shard-sample").collect()], np.int64))
    cuts = quantile_splitters(sample, ranges)

    def ranged(cuts: np.ndarray) -> DataFrame:
        @F.pandas_udf("int")
        def range_of(k: pd.Series) -> pd.Series:
            return pd.Series(np.searchsorted(cuts, k.to_numpy(), side="right").astype(np.int32))

        return keyed.withColumn(rng, range_of(key))

    while True:
        totals = ranged(cuts).groupBy(rng).agg(
            F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"), F.min(key).alias("low"), F.max(key).alias("high")
        ).collect()
        total = sum(r["bytes"] for r in totals)
        full = [r for r in totals if r["bytes"] > 4 * total / ranges and r["low"] < r["high"]]
        more = [r["low"] + (r["high"] - r["low"]) * i // 4 + 1 for r in full for i in (1, 2, 3)]
        finer = np.union1d(cuts, np.array(more, np.int64))
        if len(finer) == len(cuts):
            break
        cuts = finer

    bytes_in, rows_in = np.zeros(len(cuts) + 2, np.int64), np.zeros(len(cuts) + 2, np.int64)
    for r in totals:
        bytes_in[r[rng] + 1], rows_in[r[rng] + 1] = r["bytes"], r["rows"]

    def before(counts: np.ndarray) -> Column:
        return F.get(F.lit(np.cumsum(counts).tolist()).cast("array<bigint>"), F.col(rng))

    in_order = Window.partitionBy(rng).orderBy(group_col, key, doc_id)
    same_text = Window.partitionBy(rng, group_col)
    share = max(total, 1) / shards
    placed = (
        ranged(cuts)
        .withColumn(group_col, F.shiftright(key, SUB_BITS))
        .withColumn(row, before(rows_in) + F.row_number().over(in_order) - 1)
        .withColumn(at, before(bytes_in) + F.sum("size").over(in_order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
        .withColumn(piece, F.sum("size").over(same_text))
        .withColumn(mid, F.when(F.col(piece) <= whole_groups * share, F.min(at).over(same_text) + F.col(piece) / 2)
                    .otherwise(F.col(at) + F.col("size") / 2))
        .withColumn("shard", F.least(F.floor(F.col(mid) / share), F.lit(shards - 1)).cast("int"))
    )
    first = [None] * shards
    for r in placed.groupBy("shard").agg(F.min(row).alias("row")).collect():
        first[r["shard"]] = r["row"]
    start = F.get(F.array(*[F.lit(v).cast("long") for v in first]), F.col("shard"))
    return placed.withColumn("slot", (F.col(row) - start).cast("long")).drop(group_col, key, rng, row, at, piece, mid)
