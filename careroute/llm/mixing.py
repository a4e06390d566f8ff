"""Mixing sources to target weights by fitting word budgets.

Each source gets a word budget.  Documents are counted by exact length; whole passes over the
source and an even share of every length use most of the budget, and a bounded-knapsack
dynamic programme over lengths fills the rest.  Which documents of a length are taken is
decided by a seeded order.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroute.functions.ordering import positions
from careroute.llm.common import fresh, landed, n_words, prepare


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int, reserve: int = 8192) -> np.ndarray:
    """How many documents of each length to take so that their words come closest below ``budget``.

    An even share of every length is taken first; what rounding leaves of a document is carried
    on to the next length, so rare lengths keep their share.  About ``reserve`` words are left.  The dynamic programme keeps reachable sums as bits of one integer.
    """
    words = int((lengths * counts).sum())
    if words <= budget:
        return counts.copy()
    by_length = np.argsort(lengths, kind="stable")
    upto = np.floor(np.cumsum(counts[by_length]) * (max(0, budget - reserve) / words) + 0.5).astype(np.int64)
    taken = np.zeros_like(counts)
    taken[by_length] = np.diff(upto, prepend=0)
    left = budget - int((lengths * taken).sum())
    while left < 0:  # rounding of very large shares
        k = int(np.argmax(taken * lengths))
        taken[k] -= 1
        left += int(lengths[k])
    order = [int(k) for k in np.argsort(-lengths) if lengths[k] > 0]
    for k in order:
        more = max(0, min(int(counts[k] - taken[k]), (left - reserve) // int(lengths[k])))
        taken[k] += more
        left -= more * int(lengths[k])
    if left > 4 * reserve:  # what is left is longer than left - reserve, so only one more can fit
        for k in order:
            if taken[k] < counts[k] and lengths[k] <= left:
                taken[k] += 1
                break
        return taken
    reach, steps, mask = 1, [], (1 << (left + 1)) - 1
    for k in order:
        room, pack = min(int(counts[k] - taken[k]), left // int(lengths[k])), 1
        while room and not reach >> left & 1:
            pack = min(pack, room)
            steps.append((reach, k, pack))
            reach = (reach | reach << pack * int(lengths[k])) & mask
            room, pack = room - pack, 2 * pack
        if reach >> left & 1:
            break
    total = reach.bit_length() - 1
    for sums, k, pack in reversed(steps):
        if not sums >> total & 1:
            taken[k] += pack
            total -= pack * int(lengths[k])
    return taken


def source_targets(sources: DataFrame, weights: tuple[int, ...], max_repeats: int) -> DataFrame:
    """Add ``target`` to sources (src, is_null, source_size).

    The sources, by code point with null last, have the ``weights`` in turn and share all
    words by weight.  No target exceeds ``max_repeats`` times the source; what is above goes
    to the others by weight, again and again until none is above.
    """
    ranked = positions(sources, [], ["is_null", "src"], out="rank")
    weight = F.get(F.array(*map(F.lit, weights)), F.col("rank") % len(weights))
    ranked = landed(ranked.withColumn("weight", weight), "mix-sources")
    cap = max_repeats * F.col("source_size")
    per_weight = 0.0
    while True:
        full = cap <= per_weight * F.col("weight")
        r = ranked.agg(
            F.sum("source_size"), F.sum(F.when(full, cap).otherwise(0)), F.sum(F.when(full, 0).otherwise(F.col("weight")))
        ).first()
        level = (r[0] - r[1]) / r[2] if r[2] else per_weight
        if level <= per_weight:
            break
        per_weight = level
    return ranked.withColumn("target", F.least(cap.cast("double"), F.lit(float(per_weight)) * F.col("weight")))


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = 3,
    seed: str = "mix",
    text: str = "text",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add ``size`` (words), ``source_size``, ``target`` and ``repeats``, 0 to ``max_repeats``.

    ``repeats`` says how often the mix takes the document.  Null sources form one source, a
    null or empty text has no words and is never taken, and repeated rows share one fate, so a
    source with many may miss its target by their size.  Reruns agree.  An empty table gives
    an empty result.  Columns with the names above are replaced.
    """
    prepare(docs.sparkSession)
    src, draw, passes, last, length = fresh("src", "draw", "passes", "last", "length")
    sized = docs.withColumns({
        "size": n_words(F.col(text)),
        src: F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")),
        draw: F.xxhash64(F.lit(seed), F.col(doc_id), F.col(text)),
    })
    lean = landed(sized.select(F.col(src).alias("src"), "size", F.col(draw).alias("draw")), "mix-lengths")
    counted = lean.groupBy("src", "size").agg(F.count(F.lit(1)).alias("n"))
    sources = counted.groupBy("src").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = source_targets(sources.withColumn("is_null", F.col("src") == ""), weights, max_repeats)

    def plan(group: pd.DataFrame) -> pd.DataFrame:
        words, target = int(group.source_size.iloc[0]), float(group.target.iloc[0])
        whole = min(max_repeats, int(target // words)) if words else 0
        rest = int(round(target - whole * words)) if whole < max_repeats else 0
        lengths, counts = group["size"].to_numpy(np.int64), group["n"].to_numpy(np.int64)
        extra = np.where(lengths > 0, fit_budget(lengths, counts, rest), 0)
        return group[["src", "size", "source_size", "target"]].assign(passes=whole, extra=extra)

    plans = counted.join(targets, "src").groupBy("src").applyInPandas(
        plan, "src string, size long, source_size long, target double, passes int, extra long"
    )
    plans = landed(plans, "mix-plans")
    # The last document taken once more, by length; all that come before it are taken too.
    ranked = positions(lean.where("size > 0"), ["src", "size"], ["draw"], out="rank")
    ends = ranked.join(plans.where("extra > 0"), ["src", "size"]).where("rank = extra - 1").groupBy("src", "size").agg(F.max("draw").alias("last"))
    plans = plans.join(ends, ["src", "size"], "left").select(
        F.col("src").alias(src), F.col("size").alias(length), "source_size", "target", F.col("passes").alias(passes), F.col("last").alias(last)
    )
    mixed = sized.drop("source_size", "target", "repeats").join(plans, [sized[src] == plans[src], F.col("size") == F.col(length)])
    taken = F.when(F.col("size") == 0, 0).otherwise(F.col(passes) + F.coalesce(F.col(draw) <= F.col(last), F.lit(False)).cast("int"))
    return mixed.withColumn("repeats", taken).drop(sized[src]).drop(plans[src]).drop(length, draw, passes, last)
