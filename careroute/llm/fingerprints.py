"""Document fingerprints: minima of universal hash functions over word shingles, as text.

Two fingerprints agree in about the share of minima that is the Jaccard similarity of the
shingle sets, so a pair can be judged without its texts.  To find similar documents among many,
bands of minima are joined and the candidates' whole sets compared.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from careroute.llm.common import landed, prepare, rows_among
from careroute.llm.hashing import shingles
from careroute.llm.minhash import signature

#: Hex digits per minimum: its last 16 bits.
DIGITS = 4


def print_of(text: str | None, minima: int = 128, shingle_words: int = 5) -> str:
    return signature(shingles(text, shingle_words), minima).astype(">u2").tobytes().hex()


def agreement(left: str | None, right: str | None) -> float:
    if not left or not right:
        return 0.0
    return float((np.frombuffer(left.encode(), f"S{DIGITS}") == np.frombuffer(right.encode(), f"S{DIGITS}")).mean())


def fingerprint(text: Column, minima: int = 128, shingle_words: int = 5) -> Column:
    """The fingerprint of every text, ``DIGITS`` hex digits per minimum.

    Equal texts have equal fingerprints, as do texts that differ only in the case of A-Z or in
    ASCII blanks.  A text with fewer than ``shingle_words`` words is one shingle; null texts and
    texts without words have the fingerprint of no shingles, all ``f``.
    """

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: print_of(t, minima, shingle_words))

    return run(text)


def likeness(left: Column, right: Column) -> Column:
    """The share of minima in which two fingerprints agree, from 0 to 1; 0 if one is null."""

    @F.pandas_udf("double")
    def run(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([agreement(a, b) for a, b in zip(left, right)], dtype=float)

    return run(left, right)


def find_similar(queries: DataFrame, corpus: DataFrame, similarity: float = 0.8, shingle_words: int = 5, band: int = 4) -> DataFrame:
    """Documents of ``corpus`` that resemble those of ``queries``, both (doc_id, text).

    Returns query_id, doc_id and jaccard, the similarity of the whole shingle sets, where it is
    ``similarity`` or more.  Equal sets of one table count as one document, with its smallest id.
    Pairs must share ``band`` minima in a row; at 0.8 that misses one pair in ten million.  Null
    ids, null texts and texts without words resemble nothing.
    """
    prepare(queries.sparkSession)

    @F.pandas_udf("array<long>")
    def shingled(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: shingles(t, shingle_words).view(np.int64))

    def banded(docs: DataFrame, name: str) -> tuple[DataFrame, DataFrame]:
        known = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias(name), fingerprint(F.col("text"), shingle_words=shingle_words).alias("print"), shingled("text").alias("set"))
        known = landed(known.where(F.size("set") > 0), "fingerprints")
        firsts = known.groupBy("print", F.xxhash64("set").alias("h")).agg(F.min(name).alias(name))
        step = band * DIGITS
        bands = F.transform(F.sequence(F.lit(0), F.floor(F.length("print") / step).cast("int") - 1), lambda k: F.struct(k.alias("k"), F.substring("print", k * step + 1, F.lit(step)).alias("minima")))
        return known, landed(firsts.select(name, F.explode(bands).alias("band")), "fingerprint-bands")

    (asked, left), (known, right) = banded(queries, "query_id"), banded(corpus, "doc_id")
    pairs = landed(left.join(right, "band").select("query_id", "doc_id").distinct(), "fingerprint-pairs")
    sets = rows_among(known, "doc_id", pairs.select("doc_id")).dropDuplicates(["doc_id"]).select("doc_id", F.col("set").alias("other"))
    both = pairs.join(asked.dropDuplicates(["query_id"]).select("query_id", "set"), "query_id").join(sets, "doc_id")
    shared = F.size(F.array_intersect("set", "other"))
    return both.select("query_id", "doc_id", (shared / (F.size("set") + F.size("other") - shared)).alias("jaccard")).where(F.col("jaccard") >= similarity - 1e-9)
