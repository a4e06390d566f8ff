"""Licence notices in documents, found by a trained paragraph classifier.

A sparse logistic regression over word n-grams names the licence family of a paragraph, or
"unknown".  How sure it must be is calibrated on paragraphs kept out of the training.  A
family counts only if the paragraph also matches one of the family's templates.
"""

from __future__ import annotations

import functools
import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careroute.llm.common import prepare
from careroute.llm.licence_texts import LABELS, NAMES, NOTICES, ORDINARY, OTHER_NAMES, STATEMENTS

#: Every template holds one of these, so a paragraph without any can't match one.
STEMS = (
    "licen", "copyright", "permission", "redistribut", "public domain", "rights reserved", "free to copy",
    "released under", "available under", "distributed under",
)
#: Words, cut before a version: "GPLv3" is "gpl".
TOKEN = re.compile(r"cc0|[a-z]+?(?=v?\d)|[a-z]+")
SAME_WORD = {"licence": "license", "licenced": "licensed", "licences": "licenses", "v": "", "version": ""}
SENTENCE_END = re.compile(r"(?<=[.!?;])\s+")
SPDX_TAG = "spdx-license-identifier:"
SPDX_OPERATOR = re.compile(r"\s+(?:or|and|with)\s+|[()]")
UNKNOWN, RESERVED = "unknown", "Proprietary"


def terms(paragraph: str) -> list[str]:
    """Words in one spelling, without versions and years."""
    return [w for w in (SAME_WORD.get(w, w) for w in TOKEN.findall(paragraph.lower())) if w]


def edge_pairs(words: list[str]) -> set[tuple[str, str]]:
    """Neighbouring words, the paragraph's two ends included."""
    return set(zip(["^", *words], [*words, "$"]))


def ngrams(words: list[str]) -> set[str]:
    padded = ["^", *words, "$"]
    return set(words) | {" ".join(padded[k : k + n]) for n in (2, 3) for k in range(len(padded) - n + 1)}


class Template(NamedTuple):
    words: list[str]
    name: str = ""  # words that must stand in the paragraph
    whole: bool = False  # whether the paragraph may hold nothing else

    def likeness(self, words: list[str]) -> float:
        """Share of the template's word pairs that the paragraph has; for whole lines, of both's pairs."""
        if f" {self.name} " not in f" {' '.join(words)} " and self.name:
            return 0.0
        pairs = edge_pairs(words)
        if self.whole:
            own = edge_pairs(self.words)
            return len(pairs & own) / len(pairs | own)
        own = set(zip(self.words, self.words[1:]))
        return len(pairs & own) / len(own)


def filled(form: str, name: str) -> list[str]:
    return terms(form.format(name).lower().replace("license license", "license"))


@functools.cache
def templates() -> dict[str, list[Template]]:
    """Notices as they stand, and all ways to state each of the family's names."""
    out = {f: [Template(terms(t)) for t in NOTICES.get(f, ())] for f in {**NOTICES, **NAMES}}
    for family, names in NAMES.items():
        for name in names:
            told = " ".join(terms(name))
            out[family] += [Template(filled(s, name), told) for s in STATEMENTS]
            out[family] += [Template(filled(s, name), told, True) for s in LABELS]
    return out


@dataclass
class LicenceModel:
    families: list[str]
    columns: dict[str, int]
    weights: np.ndarray
    bias: np.ndarray
    threshold: float = 0.5

    def probabilities(self, words: list[str]) -> np.ndarray:
        seen = sorted(self.columns[g] for g in ngrams(words) if g in self.columns)
        logits = self.bias + self.weights[seen].sum(axis=0) / max(1.0, len(seen)) ** 0.5
        odds = np.exp(logits - logits.max())
        return odds / odds.sum()

    def family(self, paragraph: str) -> tuple[str, float, float]:
        """Family or "unknown", its probability, and how well its best template matches."""
        words = terms(paragraph)
        p = self.probabilities(words)
        k = int(p.argmax())
        if self.families[k] == UNKNOWN or p[k] < self.threshold:
            return UNKNOWN, float(p[self.families.index(UNKNOWN)]), 0.0
        return self.families[k], float(p[k]), max(t.likeness(words) for t in templates()[self.families[k]])


LONGEST = max(len(terms(t)) for texts in NOTICES.values() for t in texts)


def variants(words: list[str], rng: np.random.Generator, n: int) -> list[list[str]]:
    """The sentence as it may be met: words missing, and other text before or after it."""
    out, filler = [words], [w for s in ORDINARY for w in terms(s)]
    for _ in range(n - 1):
        kept = [w for w in words if rng.random() > 0.08]
        around = [list(rng.choice(filler, rng.integers(0, 6))) for _ in range(2)]
        out.append(around[0] + kept + around[1])
    return out


def examples(rng: np.random.Generator, copies: int) -> list[tuple[list[str], str]]:
    """Paragraphs to learn from, with their families."""
    rows = []
    for family, known in templates().items():
        for t in known:
            # A name whose words may go missing would teach one family's name as another's.
            rows += [(v, family) for v in (variants(t.words, rng, copies) if not t.name else [t.words])]
            if t.name and not t.whole:
                rows += [(v, family) for v in variants(t.words, rng, 3)[1:] if f" {t.name} " in f" {' '.join(v)} "]
    rows += [(v, UNKNOWN) for t in ORDINARY for v in variants(terms(t), rng, copies)]
    rows += [(filled(s, name), UNKNOWN) for s in (*STATEMENTS, *LABELS) for name in OTHER_NAMES]
    pool = [w for known in templates().values() for t in known for w in t.words]
    return rows + [(list(rng.choice(pool, rng.integers(4, 16))), UNKNOWN) for _ in range(20 * copies)]


@functools.cache
def train(seed: int = 7, copies: int = 16, steps: int = 600, false_alarms: float = 0.01) -> LicenceModel:
    """Fit the regression, then set the threshold so that of the unknown paragraphs kept out
    of the fit at most ``false_alarms`` are taken for a licence.

    The result depends on the arguments alone, so a process trains each model once."""
    rng = np.random.default_rng(seed)
    rows = examples(rng, copies)
    families = [*templates(), UNKNOWN]
    unknown = rng.permutation([k for k, (_, f) in enumerate(rows) if f == UNKNOWN])
    kept_out = set(unknown[: len(unknown) // 5].tolist())
    learnt = [k for k in range(len(rows)) if k not in kept_out]
    grams, times = np.unique([g for k in learnt for g in ngrams(rows[k][0])], return_counts=True)
    columns = {str(g): k for k, g in enumerate(grams[times > 1])}
    x = np.zeros((len(learnt), len(columns)), np.float32)
    for i, k in enumerate(learnt):
        seen = [columns[g] for g in ngrams(rows[k][0]) if g in columns]
        x[i, seen] = max(1, len(seen)) ** -0.5
    y = np.eye(len(families), dtype=np.float32)[[families.index(rows[k][1]) for k in learnt]]
    weights, bias = np.zeros((len(columns), len(families)), np.float32), np.zeros(len(families), np.float32)
    speed = np.zeros_like(weights)
    for _ in range(steps):
        z = x @ weights + bias
        p = np.exp(z - z.max(1, keepdims=True))
        miss = y - p / p.sum(1, keepdims=True)
        speed = 0.9 * speed + x.T @ miss / len(learnt) - 1e-5 * weights
        weights += 4.0 * speed
        bias += miss.mean(0)
    model = LicenceModel(families, columns, weights, bias)
    alarms = [1 - model.probabilities(rows[k][0])[-1] for k in kept_out]
    model.threshold = float(max(0.5, np.quantile(alarms, 1 - false_alarms)))
    return model


def find_licences(docs: DataFrame, min_likeness: float = 0.6, text: str = "text") -> DataFrame:
    """Add ``licences`` and ``notices`` to every document.

    ``notices`` lists each line that states a licence, or starts a notice wrapped over several:
    its number from 0, family, probability and template likeness.  ``licences`` lists the families, without repeats.  Both are
    empty for null and empty texts and where nothing is found.  Repeated rows stay, each with the
    same result.  Columns of those names are replaced.
    """
    prepare(docs.sparkSession)
    model = train()

    @F.pandas_udf("array<struct<paragraph: int, family: string, probability: double, likeness: double>>")
    def notices(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: paragraph_notices(t, model, min_likeness))

    found = docs.withColumn("notices", notices(F.col(text)))
    return found.withColumn("licences", F.array_sort(F.array_distinct(F.col("notices.family"))))


def parts(line: str) -> list[str]:
    """The line's sentences; of an SPDX tag, one tag for each licence it names."""
    if SPDX_TAG in line:
        names = SPDX_OPERATOR.split(line.split(SPDX_TAG, 1)[1])
        return [f"{SPDX_TAG} {n}" for n in names if n.strip()]
    return list(dict.fromkeys([line, *SENTENCE_END.split(line)]))


def paragraph_notices(text: str | None, model: LicenceModel, min_likeness: float, reach: int = 5) -> list[dict]:
    """Notices on single lines and those wrapped over lines without an empty one between.

    Of notices of one family that share a line, the one most like its template counts, then the shortest.

    Reserved rights don't count where one of the next ``reach`` lines with text grants a licence,
    as in the usual head of a licence text."""
    lowered = (text or "").lower()
    if not any(s in lowered for s in STEMS):
        return []
    met, lines = [], lowered.split("\n")

    def judge(k: int, paragraph: str) -> dict | None:
        if any(s in paragraph for s in STEMS):
            family, probability, likeness = model.family(paragraph)
            if likeness >= min_likeness:
                return {"paragraph": k, "family": family, "probability": probability, "likeness": likeness}
        return None

    for k, line in enumerate(lines):
        if any(s in line for s in STEMS):
            met += [(notice, range(k, k + 1)) for p in parts(line) if (notice := judge(k, p))]
        # No template is longer than LONGEST words, so one that starts here ends within as many.
        words, end = terms(line)[-LONGEST:], k + 1
        room = len(words) + LONGEST
        while words and end < len(lines) and lines[end].strip() and len(words) < room:
            words, end = words + terms(lines[end])[:LONGEST], end + 1
            if notice := judge(k, " ".join(words)):
                met.append((notice, range(k, end)))
    out, taken = [], set()
    for notice, span in sorted(met, key=lambda m: (-m[0]["likeness"], len(m[1]), m[0]["paragraph"])):
        places = {(k, notice["family"]) for k in span}
        if taken.isdisjoint(places):
            taken |= places
            out.append(notice)
    filled_lines = [k for k, line in enumerate(lines) if line.strip()]
    place = {k: i for i, k in enumerate(filled_lines)}
    grants = {place[n["paragraph"]] for n in out if n["family"] != RESERVED}
    out = [n for n in out if n["family"] != RESERVED or grants.isdisjoint(range(place[n["paragraph"]], place[n["paragraph"]] + reach + 1))]
    return sorted(out, key=lambda n: n["paragraph"])
