"""The prefix trie of conversations: which openings conversations share, and how often.

Turns are hashed together with their place, so the exclusive or of the hashes of a conversation's
first turns names that opening.  Conversations are grouped by the openings that end with a
whole block of turns first.  Only one conversation of each group is then looked at turn by turn,
and its turns meet those of other groups only where blocks diverge that follow the same opening.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careroute.functions.ordering import positions
from careroute.llm.common import landed, prepare


class Trie(NamedTuple):
    nodes: DataFrame
    ends: DataFrame


def key(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def without(path: str, x: str = "x", y: str = "y") -> Column:
    """The key of an opening without the turns whose hashes are in ``x`` and ``y``."""
    return key(F.col(path)["x"].bitwiseXOR(F.col(x)), F.col(path)["y"].bitwiseXOR(F.col(y)))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = 4) -> Trie:
    """Nodes and ends of the trie over ``turns`` (conv_id, turn, role, text).

    Every distinct sequence of first turns is a node, from the empty one (depth 0) on.  ``nodes``
    has node (its key), depth, conv_id (the smallest member), parent_conv_id (null for the root),
    n_convs, n_children, n_leaves (childless nodes in the subtree) and saved_chars: summed over
    the subtree, the characters of a node's last text times its members but one.  ``ends`` maps
    each conv_id to the node where it ends.

    Turns are in the order of ``turn``, null first; equal ones in an order given by their
    contents, and repeated rows are turns of their own.  A null role or text counts as empty.  Rows
    without conv_id are left out.  ``conversations`` may name conversations (conv_id) that have no
    turns; they end at the root.  Without any conversation both tables are empty.
    """
    prepare(turns.sparkSession)
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    hashed = said.select("conv_id", "turn", F.xxhash64("role", "text").alias("x"), F.xxhash64(F.lit(1), "role", "text").alias("y"), F.length("text").cast("long").alias("chars"))
    placed = positions(hashed, ["conv_id"], ["turn", "x", "y"], out="place").select(
        "conv_id", (F.col("place") + 1).alias("depth"), F.floor(F.col("place") / block_turns).alias("block"),
        F.xxhash64("place", "x").alias("x"), F.xxhash64("place", "y").alias("y"), "chars",
    )
    placed = landed(placed, "trie-turns")

    blocks = placed.groupBy("conv_id", "block").agg(F.bit_xor("x").alias("x"), F.bit_xor("y").alias("y"))
    so_far = Window.partitionBy("conv_id").orderBy("block")
    blocks = blocks.withColumn("path", key(F.bit_xor("x").over(so_far), F.bit_xor("y").over(so_far)))
    blocks = landed(blocks.select("conv_id", "block", "path", without("path").alias("before")), "trie-blocks")

    refined = landed(refine(blocks, placed), "trie-refined")
    nodes = landed(with_children(merged(refined)), "trie-nodes")
    sums = landed(subtree_sums(nodes, refined, blocks), "trie-sums")

    ids = blocks.select("conv_id") if conversations is None else blocks.select("conv_id").union(conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    root_key = key(F.lit(0).cast("long"), F.lit(0).cast("long"))
    last = blocks.groupBy("conv_id").agg(F.max_by("path", "block").alias("node"))
    ends = landed(ids.distinct().join(last, "conv_id", "left").select("conv_id", F.coalesce("node", root_key).alias("node")), "trie-ends")

    smallest, members = ends.agg(F.min("conv_id"), F.count(F.lit(1))).first()
    root = nodes.agg(
        F.count(F.when(F.col("depth") == 1, 1)).alias("n_children"), F.greatest(F.count(F.when(F.col("n_children") == 0, 1)), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_chars"),
    ).where(F.lit(members > 0)).select(
        root_key.alias("node"), F.lit(0).cast("long").alias("depth"), F.lit(smallest).cast("long").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
        F.lit(members).cast("long").alias("n_convs"), "n_children", "n_leaves", "saved_chars",
    )
    below = nodes.join(sums, "node")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    first = below.where("depth = 1").withColumn("parent_conv_id", F.lit(smallest).cast("long"))
    deeper = below.where("depth > 1").join(parents, "parent")
    return Trie(root.unionByName(first.select(*root.columns)).unionByName(deeper.select(*root.columns)), ends)


def refine(blocks: DataFrame, placed: DataFrame) -> DataFrame:
    """The openings inside every distinct block, from one conversation of its group.

    ``alone`` marks blocks that no other block competes with: their openings are nodes as they are.
    """
    groups = landed(
        blocks.groupBy("path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("block").alias("block"), F.first("before").alias("before")),
        "trie-groups",
    )
    followed = groups.groupBy("before").agg(F.count(F.lit(1)).alias("next"), F.max("path").alias("path"))
    alone = followed.where("next = 1").select("path", F.lit(True).alias("alone"))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth")
    inside = groups.join(alone, "path", "left").join(placed, ["conv_id", "block"])
    inside = inside.withColumn("ix", F.bit_xor("x").over(so_far)).withColumn("iy", F.bit_xor("y").over(so_far)).withColumn("node", without("before", "ix", "iy"))
    return inside.select(
        "conv_id", "block", "path", F.coalesce("alone", F.lit(False)).alias("alone"), "node", without("node").alias("parent"), F.col("depth").cast("long").alias("depth"), "n_convs", "chars"
    )


def merged(refined: DataFrame) -> DataFrame:
    """One row per node: openings of diverging blocks meet, the others stay."""
    shared = refined.where("not alone").groupBy("node").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"), F.first("chars").alias("chars")
    )
    return shared.unionByName(refined.where("alone").select(*shared.columns))


def with_children(nodes: DataFrame) -> DataFrame:
    nodes = landed(nodes, "trie-merged")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    return nodes.join(children, "node", "left").select(
        "node", "parent", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), ((F.col("n_convs") - 1) * F.col("chars")).alias("saved")
    )


def subtree_sums(nodes: DataFrame, refined: DataFrame, blocks: DataFrame) -> DataFrame:
    """Leaves and saved characters of every node's subtree, as (node, n_leaves, saved_chars).

    A node belongs to its smallest member, whose turns pass all nodes above.  So sums run along
    conversations: within a block over its turns, and beyond it over whole blocks.  That takes as
    many rows as there are turns, however deep the trie is.
    """
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"), "saved")
    turns = refined.join(own, ["conv_id", "depth"], "left").na.fill(0, ["leaves", "saved"])
    later = Window.partitionBy("conv_id", "block").orderBy(F.desc("depth"))
    turns = landed(turns.select("conv_id", "block", "path", "node", "leaves", "saved", *[F.sum(c).over(later).alias(f"{c}_on") for c in ("leaves", "saved")]), "trie-turn-sums")

    of_block = turns.groupBy("conv_id", "block").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved"))
    next_blocks = Window.partitionBy("conv_id").orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    passed = blocks.join(of_block, ["conv_id", "block"], "left").select("path", *[F.sum(c).over(next_blocks).alias(c) for c in ("leaves", "saved")])
    deeper = passed.where("leaves > 0 or saved > 0").groupBy("path").agg(F.sum("leaves").alias("leaves_below"), F.sum("saved").alias("saved_below"))
    total = turns.join(deeper, "path", "left").na.fill(0, ["leaves_below", "saved_below"])
    return total.groupBy("node").agg(F.sum(F.col("leaves_on") + F.col("leaves_below")).alias("n_leaves"), F.sum(F.col("saved_on") + F.col("saved_below")).alias("saved_chars"))


def digests_of_ends(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ids that end at each node, ascending and joined by commas: (node, digest).

    The ids of a node are joined in slices, and the slices are hashed one after the other, so a
    node where very many conversations end is never held whole.
    """
    n = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sliced = landed(ends.repartitionByRange(n, "node", "conv_id").withColumn("slice", F.spark_partition_id()), "trie-end-slices")
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    pieces = sliced.groupBy("node", "slice").agg(ids.alias("ids")).select(F.col("node")["x"].alias("x"), F.col("node")["y"].alias("y"), "slice", "ids")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, digest = None, None
        for batch in batches:
            done = []
            for x, y, ids in zip(batch["x"], batch["y"], batch["ids"]):
                if (x, y) == held:
                    digest.update(b",")
                elif held:
                    done.append((*held, digest.hexdigest()))
                if (x, y) != held:
                    held, digest = (x, y), hashlib.sha256()
                digest.update(ids.encode())
            yield pd.DataFrame(done, columns=["x", "y", "digest"])
        if held:
            yield pd.DataFrame([(*held, digest.hexdigest())], columns=["x", "y", "digest"])

    hashed = pieces.repartition(n, "x", "y").sortWithinPartitions("x", "y", "slice").mapInPandas(run, "x long, y long, digest string")
    return hashed.select(key(F.col("x"), F.col("y")).alias("node"), "digest")
