"""Connected components by alternating large-star and small-star steps.

Both steps link every node to the smallest node it has seen, so trees flatten in a few rounds
whatever their depth.  Neighbourhoods are reduced to their minimum before anything is joined,
so a node with very many neighbours is no burden.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroute.llm.common import landed


def components(edges: DataFrame) -> DataFrame:
    """Map every ``node`` of ``edges`` (a, b) to its ``component``, the smallest node it reaches."""
    links = landed(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "links")
    state = _state(links)
    while True:
        # Large-star: each node's greater neighbours join the smallest node around it.
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Small-star: each node and its smaller neighbours join the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = landed(small.where("a > b").distinct(), "links")
        now = _state(links)
        if now == state:
            return links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        state = now


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
