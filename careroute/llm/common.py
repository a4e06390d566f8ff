"""Helpers shared by the operators: word counts and unique scratch column names."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from careroute.session import new_work_dir, shared_dir, ship_package

#: A word is a run of characters other than the ASCII blanks (space, tab to carriage return).
WORD = r"[^\x20\x09-\x0D]+"


def prepare(spark: SparkSession) -> None:
    """Make the package importable in tasks and set the shared checkpoint folder."""
    ship_package(spark)
    shared_dir(spark)


def landed(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back.

    Cuts lineage with real size statistics, and survives lost executors.
    """
    path = new_work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def n_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def fresh(*names: str) -> list[str]:
    """Column names that no input column can clash with."""
    tag = uuid.uuid4().hex[:8]
    return [f"_{n}_{tag}" for n in names]


def hashed_members(df: DataFrame, column: str, ids: DataFrame, bits: int = 1 << 25) -> Column:
    """A condition on ``df``: can its long ``column`` be in the one-column frame ``ids``?

    Never false for an id that is in ``ids``.  The ids are sent to tasks as a bitmap of their
    hashes, which has a fixed size whatever their number.
    """

    def spot(c: str) -> Column:
        return F.pmod(F.xxhash64(c), F.lit(bits))

    # Bitmap functions number bits from 1; each group of 32768 makes one binary value.
    parts = ids.select((spot(ids.columns[0]) + 1).alias("_h")).groupBy(F.bitmap_bucket_number("_h").alias("b")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_h")).alias("m")
    )
    bitmap = np.zeros(bits // 8, np.uint8)
    for r in parts.collect():
        low = (r["b"] - 1) * 4096
        bitmap[low : low + 4096] = np.frombuffer(r["m"], np.uint8)
    sent = df.sparkSession.sparkContext.broadcast(bitmap)

    @F.pandas_udf("boolean")
    def marked(h: pd.Series) -> pd.Series:
        h = h.to_numpy()
        return pd.Series((sent.value[h >> 3] >> (h & 7).astype(np.uint8) & 1).astype(bool))

    return marked(spot(column))


def rows_among(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose long ``column`` is in the one-column frame ``ids``.

    The bitmap drops most other rows before the join shuffles any.
    """
    some = df.where(hashed_members(df, column, ids))
    return some.join(ids.withColumnRenamed(ids.columns[0], column).distinct(), column, "left_semi")


def rows_outside(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """The rows of ``df`` whose long ``column`` is null or not in the one-column frame ``ids``.

    Rows that no id can match by the bitmap never enter a shuffle.
    """
    maybe = hashed_members(df, column, ids)
    key = ids.columns[0]
    unsure = df.where(maybe).join(ids.withColumnRenamed(key, column).distinct(), column, "left_anti")
    return df.where(~maybe).unionByName(unsure.select(*df.columns))
