"""Repeated passages: every byte inside a string of ``length`` bytes that occurs earlier.

This is suffix-array de-duplication over a sparse set of suffixes.  Of the byte strings in a
window of ``length`` bytes, the one with the smallest fingerprint is the window's anchor, so
equal windows have equal anchors wherever they stand, and only suffixes that start at anchors
need sorting.  Sampled splitters range-partition them by their leading bytes; each range is
sorted, and neighbours with equal leading bytes are compared.

Neighbouring windows with one anchor form a stretch.  A stretch that also occurs earlier as a
whole is settled at once.  Where stretches begin alike but differ, as at the edges of a copy,
their windows are compared one by one.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from careroute.llm.common import hashed_members, landed, prepare, rows_among
from careroute.llm.hashing import mixed, multipliers

CHUNK = 1 << 19
GRAM = 32
BASE = 0xD1342543DE82EF95
U = np.uint64


@functools.cache
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of ``BASE`` and of its inverse modulo 2**64."""
    series = lambda x: np.cumprod(np.concatenate((np.ones(1, U), np.full(CHUNK, x, U))))
    return series(BASE), series(pow(BASE, -1, 1 << 64))


class Chunk:
    """Texts side by side, with fingerprints of any byte string in constant time."""

    def __init__(self, parts: list[tuple[int, int, bytes]]):
        sizes = np.array([len(p[2]) for p in parts])
        self.begin = np.cumsum(sizes) - sizes
        self.ids, self.offsets = np.array([p[0] for p in parts]), np.array([p[1] for p in parts])
        self.data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
        up, self.down = powers()
        self.sums = np.concatenate((np.zeros(1, U), np.cumsum(multipliers(256, 5)[self.data] * up[: len(self.data)])))

    def prints(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, length: int) -> np.ndarray:
        """For every byte: does a window that starts there stay in its text?"""
        inside = np.ones(max(0, len(self.data) - length + 1), bool)
        for end in np.append(self.begin[1:], len(self.data)):
            inside[max(0, end - length + 1) : end] = False
        return inside

    def place(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        part = np.searchsorted(self.begin, start, side="right") - 1
        return self.ids[part], self.offsets[part] + start - self.begin[part]


def chunks(ids: pd.Series, texts: pd.Series, length: int) -> Iterator[Chunk]:
    """Texts of ``length`` bytes or more in chunks; long ones are cut so that no window is lost."""
    held, size = [], 0
    for i, text in zip(ids, texts):
        data = text.encode("utf-8", "replace")
        for low in range(0, max(len(data) - length + 1, 0), CHUNK // 2):
            part = data[low : low + CHUNK // 2 + length - 1]
            if size + len(part) > CHUNK:
                yield Chunk(held)
                held, size = [], 0
            held.append((i, low, part))
            size += len(part)
    if held:
        yield Chunk(held)


def stretches(chunk: Chunk, length: int) -> pd.DataFrame:
    """One row per stretch: leading bytes of its anchor, fingerprint of the whole, place and extent."""
    inside = chunk.windows(length)
    gram = np.arange(len(chunk.data) - GRAM + 1)
    prints = chunk.prints(gram, gram + GRAM)
    least, reach, want = (prints >> U(20) << U(20)) | gram.astype(U), 1, length - GRAM + 1
    while reach < want:
        step = min(reach, want - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    anchor = (least & U(CHUNK - 1)).astype(np.int64)
    same = np.concatenate(([False], (anchor[1:] == anchor[:-1]) & inside[1:] & inside[:-1], [False]))
    first, last = np.flatnonzero(inside & ~same[:-1]), np.flatnonzero(inside & ~same[1:])
    at = anchor[first]
    lead = chunk.data[at[:, None] + np.arange(3)].astype(U) @ np.array([1 << 56, 1 << 48, 1 << 40], U)
    shape = (at - first).astype(U) * U(0x9E3779B97F4A7C15) + (last - first).astype(U) * U(0xC2B2AE3D27D4EB4F)
    ids, offsets = chunk.place(first)
    return pd.DataFrame({
        "lead": (lead | prints[at] >> U(24)).view(np.int64),
        "whole": mixed(chunk.prints(first, last + length) + shape).view(np.int64),
        "id": ids, "start": offsets, "more": (last - first).astype(np.int32),
    })


def earliest(rows: pd.DataFrame, key: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split rows by whether their ``key`` occurs at an earlier place in this batch.

    Those that do are settled: they come second, as ``again`` with neighbours joined, and nothing
    else needs to be compared with them.
    """
    k, i, s = (rows[c].to_numpy() for c in (key, "id", "start"))
    order = np.lexsort((s, i, k))
    k = k[order]
    new = np.concatenate(([True], k[1:] != k[:-1]))[: len(rows)]
    first = order[np.maximum.accumulate(np.where(new, np.arange(len(rows)), 0))]
    again = np.zeros(len(rows), bool)
    again[order] = (i[order] != i[first]) | (s[order] != s[first])
    del k, order, new, first
    later = rows[again].sort_values(["id", "start"])
    i, s = later["id"].to_numpy(), later["start"].to_numpy()
    end = s + later["more"].to_numpy()
    cut = (i[1:] != i[:-1]) | (s[1:] > end[:-1] + 1)
    head, tail = np.flatnonzero(np.concatenate(([True], cut))[: len(s)]), np.flatnonzero(np.concatenate((cut, [True]))[-len(s) or 1 :][: len(s)])
    joined = later.iloc[head].assign(more=(end[tail] - s[head]).astype(np.int32), again=True)
    return rows[~again].assign(again=False), joined


def in_batches(frames: Iterator[pd.DataFrame], size: int = 1_000_000) -> Iterator[pd.DataFrame]:
    """Join frames until they have ``size`` rows, which bounds the memory of a task.

    A batch belongs to its reader alone, so it can be freed before the next is built.
    """
    held, n = [], 0
    for frame in frames:
        held.append(frame)
        n += len(frame)
        if n >= size:
            held, n = [pd.concat(held)], 0
            yield held.pop()
    if n:
        held = [pd.concat(held)]
        yield held.pop()


def settled_rows(frames: Iterator[pd.DataFrame], key: str, size: int = 1 << 16) -> Iterator[pd.DataFrame]:
    """``earliest`` of every batch, handed on in small pieces."""
    for parts in map(functools.partial(earliest, key=key), in_batches(frames)):
        for rows in parts:
            for low in range(0, len(rows), size):
                yield rows.iloc[low : low + size]


def find_repeats(bodies: DataFrame, length: int) -> DataFrame:
    """Removed spans (id, start, more) of documents (id, text): windows start to start + more."""
    spark = bodies.sparkSession
    schema = "lead long, whole long, id long, start long, more int, again boolean"
    ranges = 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))

    def suffixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from settled_rows((stretches(c, length) for c in chunks(batch["id"], batch["text"], length)), "whole")

    # About 500 documents, however many there are: each is drawn by a hash of its id.
    share = 500 / max(bodies.count(), 1)
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 40)) < F.lit(int(min(share, 1) * (1 << 40)))
    sample = bodies.where(drawn).mapInPandas(suffixes, schema)
    leads = np.sort(np.array([r[0] for r in sample.select("lead").sample(0.2, 1).collect()], np.int64))
    splitters = leads[np.arange(1, ranges) * len(leads) // ranges] if len(leads) else leads

    def ranged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in suffixes(batches):
            place = np.searchsorted(splitters, rows["lead"].to_numpy(), side="right")
            yield rows.assign(range=np.where(rows["again"], rows["whole"] % ranges, place).astype(np.int32))

    in_order = Window.partitionBy("range", "lead", "whole").orderBy("id", "start")
    alike = Window.partitionBy("range", "lead")
    compared = (
        bodies.mapInPandas(ranged, schema + ", range int")
        .withColumn("lead", F.when(~F.col("again"), F.col("lead")))
        .repartition("range")
        .withColumn("again", F.col("again") | (F.rank().over(in_order) > 1))
        .withColumn("edge", ~F.col("again") & (F.min("whole").over(alike) != F.max("whole").over(alike)))
        .where("again or edge").select("id", "start", "more", "edge")
    )
    compared = landed(compared, "repeats")
    return compared.where("not edge").drop("edge").unionByName(edge_repeats(bodies, compared.where("edge"), length))


def edge_repeats(bodies: DataFrame, edges: DataFrame, length: int) -> DataFrame:
    """Compare the windows of stretches (id, start, more) one by one."""
    asked = edges.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("more").alias("mores"))
    schema = "print long, id long, start long, more int, again boolean"

    def asked_windows(batch: pd.DataFrame) -> Iterator[pd.DataFrame]:
        wanted = {}
        for i, starts, mores in zip(batch["id"], batch["starts"], batch["mores"]):
            change = np.zeros(int((starts + mores).max()) + 2, np.int32)
            np.add.at(change, starts, 1)
            np.add.at(change, starts + mores + 1, -1)
            wanted[i] = np.flatnonzero(change.cumsum() > 0)
        for chunk in chunks(batch["id"], batch["text"], length):
            inside = chunk.windows(length)
            at = []
            for begin, i, offset in zip(chunk.begin, chunk.ids, chunk.offsets):
                here = wanted[i] - offset + begin
                size = np.searchsorted(chunk.begin, begin, side="right")
                end = chunk.begin[size] if size < len(chunk.begin) else len(chunk.data)
                at.append(here[(here >= begin) & (here < min(end, len(inside)))])
            at = np.concatenate(at)
            at = at[inside[at]]
            ids, starts = chunk.place(at)
            yield pd.DataFrame({"print": chunk.prints(at, at + length).view(np.int64), "id": ids, "start": starts, "more": np.int32(0)})

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from settled_rows(asked_windows(batch), "print")

    texts = rows_among(bodies, "id", edges.select("id")).join(asked, "id")
    single = texts.mapInPandas(windows, schema)
    settled = single.withColumn("key", F.when(F.col("again"), F.col("id")).otherwise(F.col("print")))
    in_order = Window.partitionBy("key", "again", "print").orderBy("id", "start")
    found = settled.withColumn("later", F.col("again") | (F.rank().over(in_order) > 1)).where("later")
    return found.select("id", "start", "more")


def remove_repeats(docs: DataFrame, length: int = 100, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Return doc_id, kept (binary), n_bytes, n_removed and n_spans for every row of ``docs``.

    ``kept`` is the UTF-8 text without the bytes covered by a ``length``-byte string that also
    starts earlier: in a document with a smaller id, or before in the same one.  ``n_spans``
    counts the removed runs.  Strings are compared by 64-bit fingerprints.  A null text
    counts as empty.  Rows with a null id lose nothing and cause no removal.  Repeated rows
    count as one document; of an id with several texts, all lose what is found in any.
    """
    spark = docs.sparkSession
    prepare(spark)
    if length < GRAM:
        raise ValueError(f"length must be at least {GRAM}")
    bodies = docs.select(F.col(doc_id).cast("long").alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    spans = landed(find_repeats(bodies.where("id is not null"), length), "repeats-spans")
    by_doc = spans.groupBy("id").agg(F.collect_list("start").alias("starts"), F.collect_list("more").alias("mores"))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([without(*r, length) for r in batch[["id", "text", "starts", "mores"]].itertuples(index=False)],
                               columns=["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    schema = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"
    touched = hashed_members(bodies, "id", spans.select("id"))
    sure = F.coalesce(~touched, F.lit(True)) | F.col("id").isNull()
    zero = F.lit(0).cast("long")
    whole = bodies.where(sure).select(
        F.col("id").alias("doc_id"), F.col("text").cast("binary").alias("kept"), F.octet_length("text").cast("long").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans")
    )
    return whole.unionByName(bodies.where(~sure).join(by_doc, "id", "left").mapInPandas(cut, schema))


def without(i: int, text: str, starts: np.ndarray | None, mores: np.ndarray | None, length: int) -> tuple:
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    if starts is None:
        return i, data.tobytes(), len(data), 0, 0
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, np.minimum(starts, len(data)), 1)
    np.add.at(change, np.minimum(starts + mores + length, len(data)), -1)
    gone = change.cumsum()[:-1] > 0
    return i, data[~gone].tobytes(), len(data), int(gone.sum()), int(np.count_nonzero(gone & ~np.concatenate(([False], gone[:-1]))))
