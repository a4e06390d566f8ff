"""Hard negatives for contrastive training, mined exactly with packed R-trees.

A task packs its vectors into an R-tree.  The box of a node gives an interval for each coordinate,
and so for the inner product of all its vectors with an anchor.  Nodes are opened in order of
the best score they can hold, and only for searches whose window and k-th score they can reach.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from careroute.llm.common import landed, prepare
from careroute.llm.topk import as_integers, shards

FOUND = "anchor_id long, positive_id long, vec_id long, score long"
EVERY = np.iinfo(np.int64).max


def tiles(vectors: np.ndarray, leaf: int) -> list[np.ndarray]:
    """Rows in leaves of at most ``leaf``, by sort-tile-recursive packing, widest coordinate first."""
    axes = np.argsort(-(vectors.max(axis=0, initial=0) - vectors.min(axis=0, initial=0)), kind="stable")

    def cut(rows: np.ndarray, depth: int) -> list[np.ndarray]:
        pages = -(-len(rows) // leaf)
        if pages <= 1 or not len(axes):
            return [rows[low : low + leaf] for low in range(0, len(rows), leaf)]
        axis, left = axes[depth % len(axes)], max(len(axes) - depth, 1)
        slabs = max(2, int(np.ceil(pages ** (1 / left))))
        ordered = rows[np.argsort(vectors[rows, axis], kind="stable")]
        return [tile for slab in np.array_split(ordered, slabs) if len(slab) for tile in cut(slab, depth + 1)]

    return cut(np.arange(len(vectors)), 0)


class PackedTree:
    """An R-tree over vectors: ``low``, ``high`` hold a node's box, ``below`` its children or rows."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, leaf: int = 256, fanout: int = 8):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.below = tiles(vectors, leaf)
        self.n_leaves = len(self.below)
        self.low = [vectors[rows].min(axis=0) for rows in self.below]
        self.high = [vectors[rows].max(axis=0) for rows in self.below]
        level = np.arange(self.n_leaves)
        while len(level) > 1:
            above = []
            for first in range(0, len(level), fanout):
                nodes = level[first : first + fanout]
                above.append(len(self.below))
                self.low.append(np.min([self.low[n] for n in nodes], axis=0))
                self.high.append(np.max([self.high[n] for n in nodes], axis=0))
                self.below.append(nodes)
            level = np.array(above)
        self.root = len(self.below) - 1


class Searches:
    """Searches for the ``k`` best scores within [``least``, ``most``], one row each.

    ``same`` says whether rows of the anchor's own label are wanted, or those of others.
    """

    def __init__(self, anchors: list, k: int, same: bool):
        self.anchor, self.positive, self.label, self.least, self.most = (np.array([a[c] for a in anchors], np.int64) for c in range(5))
        self.vectors, self.k, self.same = np.array([a[5] for a in anchors], np.float64), k, same
        self.up, self.down = np.maximum(self.vectors, 0), np.minimum(self.vectors, 0)
        self.kth = self.least.copy()
        self.row, self.score, self.id = (np.zeros(0, np.int64) for _ in range(3))

    def reachable(self, searches: np.ndarray, tree: PackedTree, node: int) -> tuple[np.ndarray, float]:
        """The searches for which the node's box may hold a result, and the best score it allows."""
        up, down, low, high = self.up[searches], self.down[searches], tree.low[node], tree.high[node]
        best = up @ high + down @ low
        open_ = (best >= self.kth[searches]) & (up @ low + down @ high <= self.most[searches])
        return searches[open_], float(best[open_].max(initial=-np.inf))

    def take(self, searches: np.ndarray, tree: PackedTree, rows: np.ndarray) -> None:
        scores = (self.vectors[searches] @ tree.vectors[rows].T.astype(np.float64)).astype(np.int64)
        wanted = (tree.labels[rows] == self.label[searches][:, None]) == self.same
        wanted &= (scores >= self.kth[searches][:, None]) & (scores <= self.most[searches][:, None]) & (tree.ids[rows] != self.anchor[searches][:, None])
        search, place = np.nonzero(wanted)
        if not len(search):
            return
        row = np.concatenate([self.row, searches[search]])
        score, ids = np.concatenate([self.score, scores[search, place]]), np.concatenate([self.id, tree.ids[rows[place]]])
        order = np.lexsort((ids, -score, row))
        row = row[order]
        rank = np.arange(len(row)) - np.searchsorted(row, row)
        kept = order[rank < self.k]
        self.row, self.score, self.id = row[rank < self.k], score[kept], ids[kept]
        full = rank == self.k - 1
        self.kth[row[full]] = score[order[full]]

    def run(self, tree: PackedTree) -> None:
        searches, best = self.reachable(np.arange(len(self.anchor)), tree, tree.root)
        heap = [(-best, tree.root, searches)] if len(searches) else []
        while heap:
            _, node, searches = heapq.heappop(heap)
            searches, _ = self.reachable(searches, tree, node)  # k-th scores have risen since
            if not len(searches):
                continue
            if node < tree.n_leaves:
                self.take(searches, tree, tree.below[node])
                continue
            for child in tree.below[node]:
                some, best = self.reachable(searches, tree, child)
                if len(some):
                    heapq.heappush(heap, (-best, int(child), some))

    def results(self) -> pd.DataFrame:
        return pd.DataFrame({"anchor_id": self.anchor[self.row], "positive_id": self.positive[self.row], "vec_id": self.id, "score": self.score})


def search_all(rows: DataFrame, asked: DataFrame, k: int, same: bool, block: int, shard_rows: int) -> DataFrame:
    """The ``k`` best rows for each of ``asked`` (anchor_id, positive_id, label, least, most, v).

    Searches are sent to tasks in blocks of about ``block``, so what is sent doesn't grow with the
    data.  Returns anchor_id, positive_id, vec_id, score and rank.
    """
    spark = rows.sparkSession
    asked = landed(asked, "negatives-asked")
    blocks = max(1, -(-asked.count() // block))
    found = None
    for number in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("anchor_id", "positive_id"), F.lit(blocks)) == number)
        sent = spark.sparkContext.broadcast([tuple(r) for r in part.select("anchor_id", "positive_id", "label", "least", "most", "v").collect()])

        def run(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            widths = {len(a[5]) for a in sent.value}
            searches = {w: Searches([a for a in sent.value if len(a[5]) == w], k, same) for w in widths}
            for batch in shards(batches, shard_rows):
                for width, group in batch.groupby(batch["v"].map(len)):
                    if width in searches:
                        searches[width].run(PackedTree(group["id"].to_numpy(), group["label"].to_numpy(), as_integers(group["v"], width)))
            for s in searches.values():
                yield s.results()

        some = landed(rows.select("id", "label", "v").mapInPandas(run, FOUND), "negatives-found")
        found = some if found is None else found.unionByName(some)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, least_percent: int = 50, most_percent: int = 95,
    vec_id: str = "vec_id", label: str = "label", integers: str = "vector", block: int = 4096, shard_rows: int = 16384,
) -> DataFrame:
    """Rows of another label that score nearly as high with an anchor as its positives do.

    ``integers`` is an array<bigint> column, a score is the inner product of two of them, and
    ``is_anchor`` is a condition on ``vectors``.  An anchor's positives are the ``positives`` other
    rows of its label with the highest scores.  For each of them, the result has the ``negatives``
    rows of other labels with the highest scores from ``least_percent`` to ``most_percent`` of the
    positive's: anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    Ties go to the smaller id; with fewer rows there are fewer results, or none.

    Rows with a null id, label or vector take no part, and vectors are compared with those of
    their own length.  Repeated rows count once, and rows with one id never pair with each other.
    Products must stay below 2 to the power of 53.  Every shard of vectors is searched whole.
    """
    prepare(vectors.sparkSession)
    known = vectors.where(F.col(vec_id).isNotNull() & F.col(label).isNotNull() & F.col(integers).isNotNull())
    rows = known.select(F.col(vec_id).cast("long").alias("id"), F.col(label).cast("long").alias("label"), F.col(integers).alias("v"), is_anchor.alias("anchor"))
    rows = landed(rows.distinct(), "negatives-vectors")
    anchors = rows.where("anchor").select(F.col("id").alias("anchor_id"), "label", "v").dropDuplicates(["anchor_id"])

    every = anchors.select("anchor_id", F.lit(0).cast("long").alias("positive_id"), "label", F.lit(-EVERY).alias("least"), F.lit(EVERY).alias("most"), "v")
    near = search_all(rows, every, positives, True, block, shard_rows)
    near = landed(near.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "negatives-positives")

    score = F.col("positive_score")
    windows = near.join(anchors, "anchor_id").select(
        "anchor_id", "positive_id", "label", F.ceil(score * least_percent / 100).alias("least"), F.floor(score * most_percent / 100).alias("most"), "v"
    )
    hard = search_all(rows, windows.where("least <= most"), negatives, False, block, shard_rows)
    return hard.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
