"""Benchmark decontamination: rare n-gram seeds find passages, Smith-Waterman alignment scores them.

A seed starts at every word of a test item and is as long as it must be to be rare: its words,
at their frequencies in the corpus, would hardly ever meet by chance in a document.  Where two
seeds of an item are near each other, the document is aligned with the item, so edited copies are
found as well.  How long seeds are depends on the benchmark, not on the size of the corpus: a copy
that is found in a small corpus is found in a large one.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroute.llm.common import landed, prepare

#: Thai to Burmese, Khmer, kana and Chinese characters, which are written without blanks.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
HAS_UNSPACED = re.compile(f"[{UNSPACED}]")
WORD, WORD_OR_SIGN = re.compile(r"\w+"), re.compile(rf"[{UNSPACED}]|[^\W{UNSPACED}]+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def tokens(text: str | None) -> list[str]:
    """Words in lower case; in scripts without blanks, every character is one."""
    lowered = (text or "").lower()
    spaced = lowered.isascii() or not HAS_UNSPACED.search(lowered)
    return (WORD if spaced else WORD_OR_SIGN).findall(lowered)


def alignment(item: np.ndarray, passage: np.ndarray) -> float:
    """Smith-Waterman local alignment of word ids, as a share of the item's score with itself.

    A match counts 2; a replaced, missing or added word costs 1.
    """
    ramp = np.arange(len(passage) + 1)
    row, best = np.zeros(len(passage) + 1, np.int64), 0
    for word in item:
        step = np.maximum(row - 1, 0)
        step[1:] = np.maximum(step[1:], row[:-1] + np.where(passage == word, 2, -1))
        row = np.maximum.accumulate(step + ramp) - ramp  # words added to the passage
        best = max(best, int(row.max()))
    return best / (2 * len(item)) if len(item) else 0.0


class SeedIndex:
    """Rare seeds of test items, looked up in runs of known words."""

    def __init__(self, items: dict[int, list[str]], counts: dict[str, int], words: int, least: int, chance: float):
        vocabulary = sorted({w for item in items.values() for w in item})
        self.number = {w: k + 1 for k, w in enumerate(vocabulary)}
        self.items = {i: np.array([self.number[w] for w in item], np.int64) for i, item in items.items()}
        share = np.array([1.0] + [max(counts.get(w, 0), 1) / max(words, 1) for w in vocabulary])
        limit = np.log(chance / max(sum(map(len, self.items.values())), 1))
        places = defaultdict(lambda: defaultdict(list))
        self.seeds = Counter()
        for i, ids in self.items.items():
            rare = np.log(share[ids])
            for start in range(len(ids)):
                length = least
                while start + length <= len(ids) and rare[start : start + length].sum() > limit:
                    length += 1
                if start + length <= len(ids):
                    places[length][int(self.keys(ids[start : start + length], np.zeros(1, np.int64), length)[0])].append((i, start))
                    self.seeds[i] += 1
        self.places = {n: dict(p) for n, p in places.items()}
        self.known = {n: np.array(sorted(p), np.uint64) for n, p in self.places.items()}

    @staticmethod
    def keys(ids: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        key = np.full(len(starts), length, np.uint64)
        for k in range(length):
            key = (key ^ ids[starts + k].astype(np.uint64)) * FACTOR
            key ^= key >> np.uint64(29)
        return key

    def matches(self, doc: list[str]) -> dict[int, float]:
        """Best alignment of every item that has two seeds near each other in ``doc``.

        Of an item with a single seed, that one is enough."""
        ids = np.fromiter(map(self.number.get, doc, [0] * len(doc)), np.int64, len(doc))
        gaps = np.flatnonzero(np.append(ids, 0) == 0)
        run = gaps[np.searchsorted(gaps, np.arange(len(ids)))] - np.arange(len(ids))
        hits: dict[int, list[tuple[int, int]]] = defaultdict(list)
        for length, known in self.known.items():
            starts = np.flatnonzero(run >= length)
            if not len(starts):
                continue
            key = self.keys(ids, starts, length)
            hit = known[np.minimum(np.searchsorted(known, key), len(known) - 1)] == key
            for start, k in zip(starts[hit].tolist(), key[hit].tolist()):
                for item, at in self.places[length][k]:
                    hits[item].append((start - at, at))
        found = {}
        for item, seeds in hits.items():
            words, size = self.items[item], max(8, len(self.items[item]))
            blocks = {begin // size for begin in accompanied(seeds, size, min(2, self.seeds[item]))}
            if blocks:
                found[item] = max(alignment(words, ids[max(0, (b - 1) * size) : (b + 3) * size]) for b in blocks)
        return found


def accompanied(seeds: list[tuple[int, int]], reach: int, least: int) -> list[int]:
    """Where the item would begin, for seeds (begin, place in the item) in groups of ``least`` places.

    Seeds that agree on the beginning to within ``reach`` words, one by one, are a group."""
    groups: list[list[tuple[int, int]]] = []
    for seed in sorted(seeds):
        if groups and seed[0] - groups[-1][-1][0] <= reach:
            groups[-1].append(seed)
        else:
            groups.append([seed])
    return [begin for g in groups if len({at for _, at in g}) >= least for begin, _ in g]


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    min_score: float = 0.5,
    min_seed: int = 3,
    chance: float = 0.01,
    block_chars: int = 16_000_000,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return doc_id, item_id and score for every document that holds a test item's text.

    ``score`` is the alignment score as a share of a whole copy's; ``min_score`` and above
    counts.  Seeds have ``min_seed`` words or more, as many as let a word of a document begin
    any seed by chance less often than ``chance``.  The benchmark (item_id, text) is taken in
    blocks of about ``block_chars`` characters, so what is sent to tasks doesn't grow with it.
    Case and punctuation don't matter.  Null and empty texts match nothing, nor do items too
    short or too common to hold a rare seed; repeated rows count once, and null ids take no part.
    """
    spark = docs.sparkSession
    prepare(spark)
    bodies = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text")).where("doc_id is not null and text is not null")
    asked = benchmark.select("item_id", "text").where("item_id is not null and text is not null")
    chars = asked.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    schema = "doc_id long, item_id long, score double"
    found = spark.createDataFrame([], schema)
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).distinct().collect()
        # An item id with several texts is looked for in each of them.
        texts = [(r["item_id"], tokens(r["text"])) for r in rows]
        texts = [(i, t) for i, t in texts if t]
        if not texts:
            continue
        vocabulary = spark.sparkContext.broadcast({w for _, t in texts for w in t})

        def count(batches: Iterator[pd.DataFrame], vocabulary=vocabulary) -> Iterator[pd.DataFrame]:
            seen, words = Counter(), 0
            for batch in batches:
                for t in map(tokens, batch["text"]):
                    words += len(t)
                    seen.update(filter(vocabulary.value.__contains__, t))
            yield pd.DataFrame({"word": ["", *seen], "n": [words, *seen.values()]})

        counts = {r[0]: r[1] for r in bodies.select("text").mapInPandas(count, "word string, n long").groupBy("word").sum("n").collect()}
        index = SeedIndex(dict(enumerate(t for _, t in texts)), counts, counts.get("", 0), min_seed, chance)
        sent = spark.sparkContext.broadcast((index, [i for i, _ in texts]))

        def search(batches: Iterator[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            index, names = sent.value
            for batch in batches:
                hits = [(d, names[k], s) for d, t in zip(batch["doc_id"], batch["text"]) for k, s in index.matches(tokens(t)).items() if s >= min_score]
                yield pd.DataFrame(hits, columns=["doc_id", "item_id", "score"])

        found = found.unionByName(landed(bodies.mapInPandas(search, schema), "leaks"))
    return found.groupBy("doc_id", "item_id").agg(F.max("score").alias("score"))
