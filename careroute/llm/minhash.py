"""Near-duplicate documents: MinHash banding, exact confirmation, connected components.

Documents that share a band of minima form a bucket.  Comparing all members of a bucket would
take the square of its size, so each bucket has a hub, the member with the most company, and
members are compared with their hub.  What a member and its hub don't share is short for near
copies, and it decides exactly whether two members of one hub are linked: only members that the
hub doesn't hold together are looked at again, by these differences alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroute.llm.common import landed, prepare, rows_among
from careroute.llm.components import components
from careroute.llm.hashing import mixed, multipliers, shingles


def signature(shingle_set: np.ndarray, hashes: int) -> np.ndarray:
    """The minimum of each of ``hashes`` universal hash functions over the set."""
    factor = (multipliers(hashes, 2) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    values = (shingle_set >> np.uint64(32)).astype(np.uint32)
    least = np.full(hashes, 0xFFFFFFFF, np.uint32)
    for low in range(0, len(values), 2048):
        np.minimum(least, (factor[:, None] * values[None, low : low + 2048]).min(axis=1), out=least)
    return least


def band_keys(signatures: np.ndarray, rows: int) -> np.ndarray:
    """One key per band of ``rows`` minima, different from band to band."""
    bands = signatures.reshape(len(signatures), -1, rows).astype(np.uint64)
    total = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2]).copy()
    for k, factor in enumerate(multipliers(rows, 3)):
        total += (bands[:, :, k] + np.uint64(1)) * factor
    return mixed(total).view(np.int64)


def measure(docs: DataFrame, shingle_words: int, bands: int, rows: int) -> DataFrame:
    """Size, two set fingerprints and band keys of every document (id, text)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b[low : low + 1024] for b in batches for low in range(0, len(b), 1024)):
            sets = [shingles(t, shingle_words) for t in batch["text"]]
            signatures = np.stack([signature(s, bands * rows) for s in sets]) if sets else np.zeros((0, bands * rows), np.uint32)
            yield pd.DataFrame({
                "id": batch["id"],
                "n": [len(s) for s in sets],
                "s1": [int(mixed(s).sum().view(np.int64)) for s in sets],
                "s2": [int(mixed(s ^ multipliers(1, 4)).sum().view(np.int64)) for s in sets],
                "bands": list(band_keys(signatures, rows)),
            })

    return docs.mapInPandas(run, "id long, n long, s1 long, s2 long, bands array<long>")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    bands: int = 32,
    rows: int = 5,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return doc_id, n_shingles, component_id and kept for every row of ``docs``.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of ``similarity`` or more, checked on the whole sets.  ``component_id`` is the
    smallest doc_id a document reaches over links, and ``kept`` marks that document.  Texts
    with fewer words are one shingle; null texts and texts without words have none and stay
    alone, as do null ids (with a null component).  Repeated rows each get a row, and an empty
    table gives an empty result.

    Candidates share a MinHash band; with the defaults a pair at 0.8 is missed with a chance
    of 3 in a million.  Equal sets count as one document.  Every pair of candidates ends up in
    one component or is compared.
    """
    prepare(docs.sparkSession)
    bodies = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    measured = landed(measure(bodies, shingle_words, bands, rows), "minhash")
    filled = measured.where("n > 0 and id is not null")
    classes = filled.groupBy("n", "s1", "s2").agg(F.min("id").alias("rep"))
    buckets = shared_buckets(measured.select("id", "bands").join(classes.select(F.col("rep").alias("id")), "id"))

    met = landed(against_hubs(buckets, shingle_sets(bodies, buckets, shingle_words), similarity), "minhash-hubs")
    near = components(met.where("linked").select(F.col("id").alias("a"), F.col("hub").alias("b")))
    near = landed(near.select(F.col("node").alias("a"), F.col("component").alias("b")), "minhash-components")
    rest = landed(among_members(met, near, similarity), "minhash-rest")
    links = near if rest.isEmpty() else components(near.unionByName(rest)).select(F.col("node").alias("a"), F.col("component").alias("b"))

    of_class = classes.join(links, classes["rep"] == links["a"], "left").select("n", "s1", "s2", F.coalesce("b", "rep").alias("component_id"))
    out = measured.drop("bands").join(of_class, ["n", "s1", "s2"], "left")
    component = F.when(F.col("id").isNull(), None).otherwise(F.coalesce("component_id", "id"))
    return out.select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def shared_buckets(banded: DataFrame) -> DataFrame:
    """Members (id, hub) of all buckets with two or more, each pair once, without the hubs.

    A document near the middle of its copies agrees with most of them, so it has most company.
    """
    members = landed(banded.select("id", F.explode("bands").alias("key")).distinct(), "minhash-buckets")
    company = members.groupBy("key").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    shared = landed(members.join(company, "key"), "minhash-shared")
    voice = shared.groupBy("id").agg(F.struct(F.sum("size").alias("company"), (-F.first("id")).alias("minus_id")).alias("voice"))
    hubs = shared.join(voice, "id").groupBy("key").agg((-F.max("voice")["minus_id"]).alias("hub"))
    return landed(shared.select("key", "id").join(hubs, "key").where("id != hub").select("id", "hub").distinct(), "minhash-members")


def shingle_sets(bodies: DataFrame, buckets: DataFrame, shingle_words: int) -> DataFrame:
    """The whole shingle set of every document that shares a bucket, as (id, shingles)."""
    asked = buckets.select(F.explode(F.array("id", "hub")).alias("id")).distinct()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 256):
                part = batch[low : low + 256]
                yield pd.DataFrame({"id": part["id"], "shingles": [shingles(t, shingle_words).view(np.int64) for t in part["text"]]})

    texts = rows_among(bodies.where("text is not null"), "id", asked).dropDuplicates(["id"])
    return landed(texts.mapInPandas(run, "id long, shingles array<long>"), "minhash-sets")


def against_hubs(buckets: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Compare members with their hubs: (id, hub, n, apart, linked).

    ``apart`` holds the shingles that only one of the two has.
    """
    hubs = sets.select(F.col("id").alias("hub"), F.col("shingles").alias("of_hub"))
    both = buckets.join(sets, "id").join(hubs, "hub")
    apart = F.concat(F.array_except("shingles", "of_hub"), F.array_except("of_hub", "shingles"))
    met = both.select("id", "hub", F.size("shingles").alias("n"), F.size("of_hub").alias("hub_n"), apart.alias("apart"))
    return met.select("id", "hub", "n", "apart", (F.size("apart") <= most_apart(F.col("n") + F.col("hub_n"), similarity)).alias("linked"))


def most_apart(total, similarity: float):
    """How many shingles two linked sets of ``total`` shingles together may not share."""
    return total * (1 - similarity) / (1 + similarity) + 1e-6


def among_members(met: DataFrame, near: DataFrame, similarity: float, block: int = 1 << 20) -> DataFrame:
    """Links (a, b) between members of one hub that lie in different components so far.

    Members outside their hub's component are compared with all members of that hub.  Large
    groups are dealt into blocks of about ``block`` differing shingles, and each pair of blocks is
    a group of its own, so no task holds more than two blocks.
    """
    placed = met.join(near.select(F.col("a").alias("id"), F.col("b").alias("part")), "id", "left")
    placed = placed.join(near.select(F.col("a").alias("hub"), F.col("b").alias("hub_part")), "hub", "left")
    placed = placed.withColumn("part", F.coalesce("part", "id")).withColumn("loose", F.col("part") != F.coalesce("hub_part", "hub"))
    groups = placed.groupBy("hub").agg(
        F.count(F.lit(1)).alias("members"), F.max("loose").alias("open"), F.ceil(F.sum(F.size("apart") + 64) / block).cast("int").alias("blocks")
    )
    members = placed.join(groups.where("open and members > 1").select("hub", "blocks"), "hub")
    members = members.withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    as_member = F.transform(every, lambda i: F.struct(i.alias("loose_block"), F.col("block").alias("member_block")))
    as_loose = F.transform(every, lambda i: F.struct(F.col("block").alias("loose_block"), i.alias("member_block")))
    tiles = F.when(F.col("loose"), F.array_union(as_member, as_loose)).otherwise(as_member)
    dealt = members.select("hub", "id", "n", "apart", "part", "loose", "block", F.explode(tiles).alias("tile")).select("*", "tile.*").drop("tile")

    def link(group: pd.DataFrame) -> pd.DataFrame:
        ids = group["id"].to_numpy()
        loose = np.flatnonzero(group["loose"] & (group["block"] == group["loose_block"]))
        others = np.flatnonzero(group["block"] == group["member_block"])
        found = linked_pairs(group["apart"].to_list(), group["n"].to_numpy(), group["part"].to_numpy().copy(), loose, others, similarity)
        return pd.DataFrame({"a": ids[[i for i, _ in found]], "b": ids[[j for _, j in found]]}, dtype="int64")

    return dealt.groupBy("hub", "loose_block", "member_block").applyInPandas(link, "a long, b long")


def linked_pairs(apart: list, n: np.ndarray, part: np.ndarray, loose: np.ndarray, others: np.ndarray, similarity: float) -> list[tuple[int, int]]:
    """Enough links between ``loose`` and ``others`` to join all that are linked.

    All sets are given by how they differ from the same hub (``apart``).  Shared differences are
    counted in hashed columns first, for all pairs at once: such a count is never too low, so
    only pairs that may be linked are compared exactly.  ``part`` numbers known components.
    """
    size = np.array([len(x) for x in apart])
    width = 1 << int(np.clip(np.ceil(np.log2(8 * size.mean() + 1)), 8, 12))

    def columns(rows: np.ndarray) -> np.ndarray:
        cells = np.concatenate([np.zeros(0, np.int64), *(apart[r] % width + k * width for k, r in enumerate(rows))])
        return np.bincount(cells, minlength=len(rows) * width).reshape(len(rows), width).astype(np.float32)

    found = []
    for high in range(0, len(others), 512):
        block = others[high : high + 512]
        right = columns(block)
        for low in range(0, len(loose), 512):
            rows = loose[low : low + 512]
            may_share = columns(rows) @ right.T
            differ = size[rows][:, None] + size[block] - 2 * np.minimum(may_share, np.minimum(size[rows][:, None], size[block]))
            hopeful = differ <= most_apart(n[rows][:, None] + n[block], similarity)
            for k in np.flatnonzero(hopeful.any(axis=1)):
                i, near = rows[k], block[hopeful[k]]
                while len(near := near[part[near] != part[i]]):
                    j, near = near[0], near[1:]
                    shared = len(np.intersect1d(apart[i], apart[j], assume_unique=True))
                    if size[i] + size[j] - 2 * shared <= most_apart(n[i] + n[j], similarity):
                        found.append((i, j))
                        part[part == part[j]] = part[i]
    return found
