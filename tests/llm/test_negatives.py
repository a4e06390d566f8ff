"""Hard negatives against a plain search, over made-up vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from careroute.llm.negatives import PackedTree, mine_negatives

VECTORS = "vec_id long, label int, vector array<long>, id string, score string"


def plain(rows, positives=5, negatives=3):
    rows = {r for r in rows if None not in r}
    out = []
    for a, label, v in sorted(r for r in rows if r[0] % 10 == 0):
        scored = sorted((-int(np.dot(v, w)), i, other) for i, other, w in rows if i != a and len(w) == len(v))
        for s, p, _ in [x for x in scored if x[2] == label][:positives]:
            hard = [(n, -t) for t, n, other in scored if other != label and 50 * -s <= 100 * -t <= 95 * -s][:negatives]
            out += [(a, p, rank, n, -s, t) for rank, (n, t) in enumerate(hard, 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def vectors():
    """Made-up vectors: many equal ones, negative scores, other lengths and missing parts."""
    rng = np.random.default_rng(5)
    out = [(i, int(rng.integers(4)), tuple(int(x) for x in rng.integers(-9, 30, 6))) for i in range(700)]
    out += [(i, i % 3, (20, 9, 8, 7, 6, 5)) for i in range(700, 1000)]
    out += [(i, i % 2, (1, 2)) for i in range(1000, 1030)] + [(1030, 1, ()), (1031, None, (1, 2)), (1040, 1, None), (None, 1, (1, 2)), (0, *out[0][1:])]
    return out


@pytest.mark.parametrize("block,shard_rows", [(4096, 16384), (40, 100)])
def test_negatives_match_a_plain_search(spark, vectors, block, shard_rows):
    df = spark.createDataFrame([(*v, "clash", None) for v in vectors], VECTORS)
    got = mine_negatives(df, F.col("vec_id") % 10 == 0, block=block, shard_rows=shard_rows)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert sorted(map(tuple, got.collect())) == plain(vectors)


def test_no_vectors(spark):
    assert mine_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0


def test_boxes_hold_their_rows():
    vectors = np.random.default_rng(1).integers(-50, 50, (5000, 3))
    tree = PackedTree(np.arange(5000), np.zeros(5000), vectors, leaf=64, fanout=4)
    assert sorted(np.concatenate(tree.below[: tree.n_leaves])) == list(range(5000))
    assert max(map(len, tree.below)) <= 64
    for node, below in enumerate(tree.below):
        inside = vectors[below] if node < tree.n_leaves else np.concatenate([[tree.low[n] for n in below], [tree.high[n] for n in below]])
        assert (inside >= tree.low[node]).all() and (inside <= tree.high[node]).all()
