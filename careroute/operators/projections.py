"""Projections of the nested account record."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def project_nested(accounts: DataFrame) -> DataFrame:
    """``id``, the nested ``location`` struct and ``region``; only those leaves are read."""
    return accounts.select("id", F.col("address.location").alias("location"), F.col("address.region").alias("region"))


def flatten_nested(accounts: DataFrame) -> DataFrame:
    """``id, region, lat, lng``; a leaf is null when it or an enclosing struct is null."""
    return accounts.select(
        "id",
        F.col("address.region").alias("region"),
        F.col("address.location.lat").alias("lat"),
        F.col("address.location.lng").alias("lng"),
    )


def pack_location(accounts: DataFrame) -> DataFrame:
    """``id`` and a never-null ``point`` struct built from the flattened coordinates."""
    flat = flatten_nested(accounts)
    return flat.select("id", F.struct(F.col("lat").alias("lat"), F.col("lng").alias("lng")).alias("point"))
