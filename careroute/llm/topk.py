"""Exact top-k search by inner product: one ball tree per shard of vectors, branch and bound.

A node knows the centre and radius of its vectors, which bounds the inner product any of them
can reach with a query.  Nodes are opened in order of that bound; a node that can't beat a
query's current k-th score is skipped.  A task carries the k-th scores from shard to shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careroute.llm.common import landed, prepare

NO_ID = np.iinfo(np.int64).max
NO_SCORE = np.iinfo(np.int64).min


class BallTree:
    """Nodes as (first row, last row, children, centre, radius, smallest id) over reordered vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf: int = 256):
        order, self.nodes = np.arange(len(ids)), []
        stack = [(0, len(ids), -1)]
        while stack:
            low, high, parent = stack.pop()
            rows = order[low:high]
            points = vectors[rows].astype(np.float64)
            centre = points.mean(axis=0)
            away = np.sqrt(((points - centre) ** 2).sum(axis=1))
            self.nodes.append([low, high, [], centre, away.max(), ids[rows].min()])
            if parent >= 0:
                self.nodes[parent][2].append(len(self.nodes) - 1)
            if high - low > leaf and away.max() > 0:
                pole = points[away.argmax()]
                far = points[((points - pole) ** 2).sum(axis=1).argmax()]
                half = (high - low) // 2
                order[low:high] = rows[np.argpartition(points @ (far - pole), half)]
                stack += [(low, low + half, len(self.nodes) - 1), (low + half, high, len(self.nodes) - 1)]
        self.ids, self.vectors = ids[order], vectors[order]


class Best:
    """The k best (score, id) so far of every query; ties go to the smaller id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.query_ids, self.vectors, self.k = ids, vectors, k
        self.norms = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))
        self.scores = np.full((len(ids), k), NO_SCORE, np.int64)
        self.found = np.full((len(ids), k), NO_ID, np.int64)
        self.widest = int(np.abs(vectors).max(initial=0))

    def open(self, queries: np.ndarray, node: list) -> tuple[np.ndarray, float]:
        """Queries that the node may improve, and the largest bound among them."""
        bound = self.vectors[queries] @ node[3] + self.norms[queries] * node[4]
        bound += 1e-9 * np.abs(bound) + 1e-6
        kth, last = self.scores[queries, -1], self.found[queries, -1]
        hopeful = (np.floor(bound) > kth) | ((np.floor(bound) == kth) & (node[5] < last)) | (last == NO_ID)
        return queries[hopeful], float(bound[hopeful].max(initial=-np.inf))

    def take(self, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        exact = self.widest * int(np.abs(vectors).max(initial=0)) * max(vectors.shape[1], 1) < 2**53
        kind = np.float64 if exact else np.int64
        scores = (self.vectors[queries].astype(kind) @ vectors.astype(kind).T).astype(np.int64)
        owners = np.broadcast_to(ids, scores.shape)
        itself = self.query_ids[queries][:, None] == owners
        scores = np.hstack([self.scores[queries], np.where(itself, NO_SCORE, scores)])
        owners = np.hstack([self.found[queries], np.where(itself, NO_ID, owners)])
        order = np.lexsort((owners, -(scores + 1)), axis=1)[:, : self.k]
        self.scores[queries] = np.take_along_axis(scores, order, axis=1)
        self.found[queries] = np.take_along_axis(owners, order, axis=1)

    def search(self, tree: BallTree) -> None:
        queries, bound = self.open(np.arange(len(self.query_ids)), tree.nodes[0])
        heap = [(-bound, 0, queries)]
        while heap:
            _, number, queries = heapq.heappop(heap)
            node = tree.nodes[number]
            queries, _ = self.open(queries, node)  # scores have risen since
            if not len(queries):
                continue
            if not node[2]:
                for low in range(node[0], node[1], 4096):
                    self.take(queries, tree.ids[low : min(low + 4096, node[1])], tree.vectors[low : min(low + 4096, node[1])])
            for child in node[2]:
                some, bound = self.open(queries, tree.nodes[child])
                if len(some):
                    heapq.heappush(heap, (-bound, child, some))


def as_integers(vectors: pd.Series, width: int) -> np.ndarray:
    return np.array(vectors.tolist(), np.int64).reshape(len(vectors), width)


def top_k(
    vectors: DataFrame, is_query, k: int = 10, vec_id: str = "vec_id", integers: str = "vector", query_block: int = 4096, shard_rows: int = 16384
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every query row, itself left out.

    ``integers`` is an array<bigint> column and ``is_query`` a condition on ``vectors``.
    Returns query_id, rank (from 1), vec_id and score; ties go to the smaller id, and a query
    with fewer candidates gets them all.  Vectors are compared with vectors of their own
    length.  Null vectors and null ids take no part; repeated ids count as one candidate for
    each distinct vector.  Queries are handled in blocks of ``query_block`` rows, so what is
    sent to tasks doesn't grow with the data.
    """
    spark = vectors.sparkSession
    prepare(spark)
    rows = vectors.where(F.col(vec_id).isNotNull() & F.col(integers).isNotNull())
    rows = landed(rows.select(F.col(vec_id).alias("id"), F.col(integers).alias("v"), is_query.alias("q"), F.size(integers).alias("width")).distinct(), "topk-vectors")
    asked = rows.where("q")
    blocks = max(1, -(-asked.count() // query_block))
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))
    schema = "query_id long, vec_id long, score long"
    found = None
    for block in range(blocks):
        sent = spark.sparkContext.broadcast([(r["id"], r["v"]) for r in asked.where(F.col("block") == block).select("id", "v").collect()])

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            best: dict[int, Best] = {}
            for width in {len(v) for _, v in sent.value}:
                mine = [(i, v) for i, v in sent.value if len(v) == width]
                best[width] = Best(np.array([i for i, _ in mine]), np.array([v for _, v in mine], np.int64).reshape(len(mine), width), k)
            for batch in shards(batches, shard_rows):
                for width, group in batch.groupby("width"):
                    if width in best:
                        best[width].search(BallTree(group["id"].to_numpy(), as_integers(group["v"], width)))
            for b in best.values():
                query, place = np.nonzero(b.found != NO_ID)
                yield pd.DataFrame({"query_id": b.query_ids[query], "vec_id": b.found[query, place], "score": b.scores[query, place]})

        part = landed(rows.select("id", "v", "width").mapInPandas(search, schema), "topk-found")
        found = part if found is None else found.unionByName(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def shards(batches: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Join the task's Arrow batches into shards of at least ``size`` rows, but for the last."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += len(batch)
        if n >= size:
            yield pd.concat(held, ignore_index=True)
            held, n = [], 0
    if held:
        yield pd.concat(held, ignore_index=True)
