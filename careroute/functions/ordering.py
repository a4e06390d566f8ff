"""Skew-safe positions within groups.

``Window.partitionBy(key).orderBy(...)`` sends every row of a key to one task; with one key
holding a third of the rows that task becomes the whole job.  ``positions`` ranges the rows
by (key, order) so a hot key is split over many partitions, numbers rows inside each
(partition, key) slice, and adds the sizes of the key's slices in earlier partitions.  The
offset table has at most one row per (partition, key) slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    out: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within its ``keys`` group by ``order``.

    ``order`` must break ties (end with a unique column) for a deterministic result.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    # Materialized once, so the slice numbering read by both branches below is the same
    # even if a branch is recomputed after a lost executor.
    ranged = (
        df.repartitionByRange(n, *[F.col(k) for k in keys], *order_cols)
        .withColumn("_slice", F.spark_partition_id())
        .checkpoint()
    )
    in_slice = Window.partitionBy("_slice", *keys).orderBy(*order_cols)
    local = ranged.withColumn("_local", F.row_number().over(in_slice) - 1)
    sizes = local.groupBy("_slice", *keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = local.join(offsets, ["_slice", *keys])
    return joined.withColumn(out, (F.col("_off") + F.col("_local")).cast("int")).drop("_slice", "_local", "_off")


def as_of(
    rows: DataFrame, versions: DataFrame, keys: Sequence[str], at: str, since: str, num_partitions: int | None = None
) -> DataFrame:
    """Add to each of ``rows`` the version of its ``keys`` that held at ``at``.

    That is the row of ``versions`` with equal keys and the latest ``since`` not after ``at``; it is
    added as the struct ``version``, null if there is none or a key is null.  A key should have one
    version per instant.  Rows and versions are sorted together by key and time, and versions carried
    forward.  So the work is linear in both, also for a key with very many of each: a key with more
    than a task's fair share is sorted in ranges, and versions carried from range to range.
    """
    n = num_partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = [f"_key{k}" for k in range(len(keys))]
    key_of = [F.col(k).alias(name) for k, name in zip(keys, names)]
    row, version = F.struct(*rows.columns), F.struct(*versions.columns)
    both = versions.dropna(subset=list(keys)).select(*key_of, F.col(since).alias("_time"), F.lit(0).alias("_asks"), version.alias("version")).unionByName(
        rows.select(*key_of, F.col(at).alias("_time"), F.lit(1).alias("_asks"), row.alias("_row")), allowMissingColumns=True
    ).checkpoint()
    order = ["_time", "_asks"]

    def carried_forward(part: DataFrame, groups: Sequence[str]) -> DataFrame:
        so_far = Window.partitionBy(*groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
        return part.withColumn("version", F.last("version", ignorenulls=True).over(so_far)).where("_row is not null")

    whole = reduce(Column.__and__, [F.col(name).isNotNull() for name in names])
    keyed = both.where(whole)
    # Only 4 n keys can have so many rows, at any size of the tables, so the list can go to every task.
    share = both.count() / (4 * n)
    busy = F.broadcast(keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > share).select(*names).checkpoint())
    calm = carried_forward(keyed.join(busy, names, "left_anti"), names)

    ranged = keyed.join(busy, names, "left_semi").repartitionByRange(n, *names, *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    local = carried_forward(ranged, ["_slice", *names])
    # A range begins within a key at most once, so few keys need a version from an earlier range.
    newest = ranged.groupBy("_slice", *names).agg(F.max_by("version", F.when(F.col("version").isNotNull(), F.col("_time"))).alias("_newest"))
    earlier = Window.partitionBy(*names).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = newest.withColumn("_carried", F.last("_newest", ignorenulls=True).over(earlier)).where("_carried is not null").drop("_newest")
    sliced = local.join(carried, ["_slice", *names], "left").withColumn("version", F.coalesce("version", "_carried"))

    parts = [part.select("_row", "version") for part in (both.where(~whole), calm, sliced)]
    return reduce(DataFrame.unionByName, parts).select("_row.*", "version")
