"""Named snapshots replaced in one step: each write is a new committed version."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from careroute.sinks.versioned import read_latest, write_version


def snapshot_root(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def write_snapshot(df: DataFrame, root: str, name: str) -> str:
    return write_version(df, snapshot_root(root, name))


def read_snapshot(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    return read_latest(spark, snapshot_root(root, name))
