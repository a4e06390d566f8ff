"""Fingerprints and the search by their bands, over made-up texts."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from careroute.llm.common import prepare
from careroute.llm.fingerprints import find_similar, fingerprint, likeness

DOCS = "doc_id long, text string, set string, band long"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies that differ in a few words, and odd ones."""
    rng = np.random.default_rng(4)
    out = []
    for n in (8, 60, 200, 900):
        base = [f"w{k}" for k in rng.integers(0, 5000, n)]
        for changes in (0, 0, 1, 2, n // 30, n // 8, n // 3):
            words = list(base)
            for place in rng.integers(0, n, changes):
                words[place] = "new"
            out.append(" ".join(words))
    return list(enumerate([*out, None, "", " \n", "one", "ONE", "two words", " ".join(f"w{k}" for k in range(40_000))]))


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()


def jaccard(a, b):
    return len(a & b) / len(a | b) if a | b else 1.0


def test_likeness_estimates_jaccard(spark, texts):
    prepare(spark)
    df = spark.createDataFrame([(i, t, "clash", 0) for i, t in texts], DOCS).select("doc_id", "text", fingerprint(F.col("text")).alias("a"))
    other = df.select(F.col("doc_id").alias("other"), F.col("a").alias("b"))
    got = df.join(other, F.abs(df["doc_id"] - other["other"]) < 8).select("doc_id", "other", "a", "b", likeness(F.col("a"), F.col("b")).alias("near")).collect()
    for r in got:
        x, y = texts[r["doc_id"]][1], texts[r["other"]][1]
        assert abs(r["near"] - jaccard(shingles(x), shingles(y))) < 0.2
        if shingles(x) == shingles(y):
            assert r["a"] == r["b"] and r["near"] == 1


def test_similar_documents_match_brute_force(spark, texts):
    queries = spark.createDataFrame([(i, t, "clash", 0) for i, t in texts if i % 2], DOCS)
    corpus = spark.createDataFrame([(i, t, "clash", 0) for i, t in texts] * 2, DOCS)

    def firsts(rows):
        out = {}
        for i, t in rows:
            if shingles(t):
                out.setdefault(frozenset(shingles(t)), i)
        return out

    want = {
        (q, d): round(jaccard(a, b), 9)
        for a, q in firsts(x for x in texts if x[0] % 2).items() for b, d in firsts(texts).items() if jaccard(a, b) >= 0.8
    }
    assert {(r["query_id"], r["doc_id"]): round(r["jaccard"], 9) for r in find_similar(queries, corpus).collect()} == want
    assert find_similar(queries.where("false"), corpus).count() == 0
