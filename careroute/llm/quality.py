"""Quality classifier: a generalised additive model with pairwise interactions.

Shallow trees, boosted one feature at a time in turn, are summed into one lookup table per
feature; a few pairs of features then get tables of their own the same way.  Scoring bins the
features and adds table entries, for whole batches at once.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroute.llm.common import landed, prepare

FEATURES = (
    "log_bytes", "upper", "digits", "stops", "symbols", "marks", "word_length", "distinct_words",
    "repeated_next", "distinct_lines", "words_a_line", "compressed", "longest_word", "common_word",
)
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = bytes(range(48, 58))
STOPS = b".,;:'\"-()"
MARKS = b"!?"
BLANKS = b" \t\n\r\x0b\x0c"
BESIDE_SYMBOLS = UPPER + LOWER + DIGITS + STOPS + MARKS + BLANKS + bytes(range(128, 256))


def text_features(text: str | None) -> tuple[float, ...]:
    """The values of ``FEATURES`` for one whole text; a null counts as empty."""
    text = text or ""
    data, words = text.encode("utf-8", "replace"), text.split()
    n, count = len(data) or 1, len(words) or 1
    share = lambda chars: (n - len(data.translate(None, chars))) / n
    upper = share(UPPER)
    lines = [line for line in text.split("\n") if line.strip()] or [""]
    lengths = list(map(len, words)) or [0]
    seen = Counter(words)
    # How far the text shrinks depends on its length; the head start of short texts is taken out.
    packed = len(zlib.compress(data, 1)) - 8
    return (
        math.log1p(len(data)), upper / (upper + share(LOWER) + 1e-9), share(DIGITS), share(STOPS),
        len(data.translate(None, BESIDE_SYMBOLS)) / n, share(MARKS), sum(lengths) / count,
        len(seen) / count ** 0.9, sum(map(str.__eq__, words, words[1:])) / count,
        len(set(lines)) / len(lines), math.log1p(count / len(lines)), packed / n, math.log1p(max(lengths)),
        max(seen.values(), default=0) / count,
    )


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables; ``pairs`` maps two features to a table over coarser bins."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    intercept: float = 0.0
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(x), self.intercept)
        for f, table in enumerate(self.tables):
            total += table[np.searchsorted(self.edges[f], x[:, f])]
        for (f, g), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[f], x[:, f]), np.searchsorted(self.coarse[g], x[:, g])]
        return 1 / (1 + np.exp(-total))


def best_step(gradient: np.ndarray, weight: np.ndarray, calm: float = 5.0) -> np.ndarray:
    """The tree of up to two cuts over bins that lowers the loss most, as a value per bin."""

    def gain(g, w):
        return g * g / (w + calm)

    low, high = 0, len(gradient)
    cuts = {low, high}
    for _ in range(2):
        best = (1e-9, None)
        edges = sorted(cuts)
        for a, b in zip(edges, edges[1:]):
            g, w = np.cumsum(gradient[a:b]), np.cumsum(weight[a:b])
            if b - a > 1:
                gains = gain(g[:-1], w[:-1]) + gain(g[-1] - g[:-1], w[-1] - w[:-1]) - gain(g[-1], w[-1])
                k = int(gains.argmax())
                if gains[k] > best[0]:
                    best = (gains[k], a + k + 1)
        if best[1] is None:
            break
        cuts.add(best[1])
    out, edges = np.zeros(len(gradient)), sorted(cuts)
    for a, b in zip(edges, edges[1:]):
        out[a:b] = gradient[a:b].sum() / (weight[a:b].sum() + calm)
    return out


def best_quadrants(gradient: np.ndarray, weight: np.ndarray, calm: float = 5.0) -> tuple[float, np.ndarray]:
    """The best pair of cuts, one a feature: loss gained, and a value per pair of bins."""

    def parts(t):
        c = np.pad(t.cumsum(0).cumsum(1), ((1, 0), (1, 0)))[1:-1, 1:-1]
        rows, cols, total = t.sum(1).cumsum()[:-1, None], t.sum(0).cumsum()[None, :-1], t.sum()
        return np.stack([c, rows - c, cols - c, total - rows - cols + c])

    out = np.zeros_like(gradient)
    if min(gradient.shape) < 2:
        return 0.0, out
    g, w = parts(gradient), parts(weight)
    gains = (g * g / (w + calm)).sum(0)
    i, j = np.unravel_index(gains.argmax(), gains.shape)
    value = g[:, i, j] / (w[:, i, j] + calm)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = value
    return float(gains[i, j]), out


def fit(x: np.ndarray, y: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 32, pairs: int = 6) -> AdditiveModel:
    """Learn from features ``x`` and labels ``y`` (0 or 1).  Without rows, every score is 0.5."""
    cut = lambda n: [np.unique(np.quantile(x[:, f], np.linspace(0, 1, n + 1)[1:-1])) if len(x) else np.zeros(0) for f in range(len(FEATURES))]
    model = AdditiveModel(cut(bins), cut(8))
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    if not len(x):
        return model
    base = (y.sum() + 0.5) / (len(y) + 1)
    model.intercept = math.log(base / (1 - base))
    total = np.full(len(x), model.intercept)
    fine = [np.searchsorted(e, x[:, f]) for f, e in enumerate(model.edges)]
    coarse = [np.searchsorted(e, x[:, f]) for f, e in enumerate(model.coarse)]

    def slopes(cell, size):
        p = 1 / (1 + np.exp(-total))
        return np.bincount(cell, y - p, size), np.bincount(cell, p * (1 - p), size)

    for _ in range(rounds):
        for f, table in enumerate(model.tables):
            step = rate * best_step(*slopes(fine[f], len(table)))
            table += step
            total += step[fine[f]]

    shape = {(f, g): (len(model.coarse[f]) + 1, len(model.coarse[g]) + 1) for f, g in combinations(range(len(FEATURES)), 2)}
    cells = lambda f, g: coarse[f] * shape[f, g][1] + coarse[g]
    grid = lambda f, g: [t.reshape(shape[f, g]) for t in slopes(cells(f, g), shape[f, g][0] * shape[f, g][1])]
    chosen = sorted(shape, key=lambda p: -best_quadrants(*grid(*p))[0])[:pairs]
    model.pairs = {p: np.zeros(shape[p]) for p in chosen}
    for _ in range(rounds // 3):
        for p, table in model.pairs.items():
            step = rate * best_quadrants(*grid(*p))[1]
            table += step
            total += step.ravel()[cells(*p)]
    return model


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the documents, never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.7, max_labelled: int = 20_000, text: str = "text", doc_id: str = "doc_id"
) -> DataFrame:
    """Return doc_id, held_out, score and predicted (1 from ``threshold`` on) for every row of ``docs``.

    ``labels`` has doc_id and quality.  The model learns from at most ``max_labelled`` labelled
    documents, drawn by a seeded order, and from no held-out one.  Ids labelled both ways or
    null, and null labels, teach nothing.  Null and empty texts get a score like any other;
    repeated rows each get a row.  With no usable label, every score is 0.5.
    """
    prepare(docs.sparkSession)

    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(text_features)

    measured = landed(
        docs.select(F.col(doc_id).alias("doc_id"), held_out(F.col(doc_id)).alias("held_out"), features(F.col(text)).alias("x")), "quality-features"
    )
    agreed = labels.where("quality is not null").groupBy("doc_id").agg(F.min("quality").alias("y"), F.max("quality").alias("most"))
    known = measured.where(~F.col("held_out")).join(agreed.where("y = most"), "doc_id")
    drawn = known.orderBy(F.xxhash64(F.lit("quality"), "doc_id"), "x").limit(max_labelled)
    sample = landed(drawn.select("x", "y"), "quality-sample").collect()
    model = fit(np.array([r["x"] for r in sample]).reshape(len(sample), len(FEATURES)), np.array([r["y"] for r in sample], float))

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(x.tolist()).reshape(len(x), len(FEATURES))))

    scored = measured.select("doc_id", "held_out", score("x").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
