"""Tables with one row per key, kept up to date by writing only the rows that change.

A table is a whole version (see ``versioned``) and the changes written since, each a small table of
its own under ``changes``.  Readers put the newest row of each key in place of older ones.  After
``MERGE_AFTER`` changes they are merged into a new whole version, so reading stays cheap.
A write that was cut short is never seen.  One writer per table at a time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careroute.sinks.versioned import version_path, versions, write_version

MERGE_AFTER = 16
REMOVED, WRITTEN = "_removed", "_written"


def changes_root(root: str) -> str:
    return f"{root.rstrip('/')}/changes"


def new_changes(spark: SparkSession, root: str) -> tuple[int, list[int]]:
    """The newest whole version (0 if there is none) and the changes written after it."""
    whole = max(versions(spark, root), default=0)
    return whole, [n for n in versions(spark, changes_root(root)) if n > whole]


def read_keyed(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame | None:
    """The table's current rows, or None before the first write."""
    whole, newer = new_changes(spark, root)
    table = spark.read.parquet(version_path(root, whole)) if whole else None
    if not newer:
        return table
    parts = [spark.read.parquet(version_path(changes_root(root), n)).withColumn(WRITTEN, F.lit(n)) for n in newer]
    rows = reduce(DataFrame.unionByName, parts)
    columns = [c for c in rows.columns if c not in (WRITTEN, *keys)]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), WRITTEN).alias("row")) if len(newer) > 1 else rows.select(*keys, F.struct(*columns).alias("row"))
    current = newest.where(~F.col("row")[REMOVED]).select(*keys, "row.*").drop(REMOVED)
    if table is None:
        return current
    return table.join(newest.select(*keys), list(keys), "left_anti").select(*table.columns).unionByName(current)


def write_changes(changed: DataFrame, root: str, keys: Sequence[str], removed: DataFrame | None = None) -> None:
    """Put the rows of ``changed`` in the table and take out the keys in ``removed``.

    Each key may be in one row of the two only, and keys may not be null.  What is written is as
    large as the change, but for the occasional merge."""
    spark = changed.sparkSession
    rows = changed.withColumn(REMOVED, F.lit(False))
    if removed is not None:
        rows = rows.unionByName(removed.select(*keys).withColumn(REMOVED, F.lit(True)), allowMissingColumns=True)
    taken = [*versions(spark, root, committed=False), *versions(spark, changes_root(root), committed=False)]
    rows.write.parquet(version_path(changes_root(root), max(taken, default=0) + 1))
    if len(new_changes(spark, root)[1]) > MERGE_AFTER:
        merge_changes(spark, root, keys)


def merge_changes(spark: SparkSession, root: str, keys: Sequence[str]) -> None:
    """Write the current rows as a whole version that replaces the changes so far."""
    table = read_keyed(spark, root, keys)
    if table is not None and new_changes(spark, root)[1]:
        write_version(table, root, after=max(versions(spark, changes_root(root), committed=False)))
