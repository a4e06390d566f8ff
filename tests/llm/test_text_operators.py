"""Operators on texts, against brute force over small made-up documents."""

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from careroute.llm.decontamination import find_leaks
from careroute.llm.licenses import find_licences, paragraph_notices, train
from careroute.llm.minhash import near_duplicates
from careroute.llm.quality import score_quality
from careroute.llm.substrings import remove_repeats
from careroute.sources.tables import read_table
from tests.conftest import data_dir

DOCS = "doc_id long, text string, source string, size string, rule string"


def words(rng, n):
    return [f"w{k}" for k in rng.integers(0, 3000, n)]


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, edited copies, shared passages, nulls, blanks and one long text."""
    rng = np.random.default_rng(3)
    base = [words(rng, n) for n in rng.integers(5, 120, 25)]
    out = [" ".join(w) for w in base]
    for w in base[:15]:
        for _ in range(3):
            v = list(w)
            v[rng.integers(len(v))] = "changed"
            out.append(" ".join(v))
    out += [out[3], out[3].upper(), "passage " + out[8] + " end", "", "   \n", "one", "One", None, " ".join(words(rng, 30_000)) + out[9]]
    return list(enumerate(out))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "s", "clash", None) for i, t in texts], DOCS)


def test_near_duplicates_match_brute_force(spark, texts):
    def shingles(t):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        return {tuple(w[k : k + 2]) for k in range(max(1, len(w) - 1))} if w else set()

    sets = {i: shingles(t) for i, t in texts}
    group = {i: i for i in sets}
    for _ in sets:
        for i, a in sets.items():
            for j, b in sets.items():
                if a and len(a & b) * 100 >= 80 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = near_duplicates(frame(spark, texts), shingle_words=2).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in got} == {
        i: (len(s), group[i], group[i] == i) for i, s in sets.items()
    }


def test_near_duplicates_find_every_link_of_a_loose_group(spark):
    """Made-up copies of one text, most pairs of which are just too different to be linked."""
    rng = np.random.default_rng(11)
    base, docs, sets = [f"w{k}" for k in range(200)], [], []
    for i in range(250):
        copy = list(base)
        for k in rng.choice(200, rng.integers(6, 9), replace=False):
            copy[k] = f"x{i}-{k}"
        docs.append((i, " ".join(copy)))
        sets.append(set(zip(copy, copy[1:])))
    group = list(range(250))
    for i in range(250):
        for j in range(i):
            if group[i] != group[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert 1 < len(set(group)) < 200
    got = near_duplicates(frame(spark, docs), shingle_words=2).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == dict(enumerate(group))


def test_repeats_match_brute_force(spark, texts):
    seen, want = set(), {}
    for i, t in texts:
        data = (t or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - 99):
            if data[k : k + 100] in seen:
                gone[k : k + 100] = True
            seen.add(data[k : k + 100])
        want[i] = (len(data), int(gone.sum()), hashlib.sha256(np.frombuffer(data, np.uint8)[~gone].tobytes()).hexdigest())
    got = remove_repeats(frame(spark, texts)).withColumn("sha", F.sha2("kept", 256)).collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["sha"]) for r in got} == want
    assert sum(n for _, n, _ in want.values()) > 1000


def test_leaks_find_whole_and_edited_copies_only(spark, texts):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron"
    edited = item.replace("delta", "four").replace("kappa", "ten, and more")
    docs = [(1, f"Before. {item.upper()}! After"), (2, f"before {edited} after"), (3, "alpha beta and nothing else"), (4, None), (5, ""), (None, item)]
    docs += [(i + 100, t) for i, t in texts]
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "")], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in find_leaks(frame(spark, docs + docs[:1]), benchmark).collect()}
    assert set(got) == {(1, 7), (2, 7)} and got[1, 7] == 1 > got[2, 7] > 0.5


def test_licences_by_paragraph(spark):
    docs = [
        (1, "Some text.\nReleased under the MIT License.\nMore"), (2, "Licensed under the Apache License, Version 2.0."),
        (3, "This work is licensed under the GNU General Public License, version 2."), (4, "Licensed under CC BY-NC 4.0."),
        (5, "He lost his driving license on the way home."), (6, "The MIT students had permission to leave."), (7, None), (8, ""),
    ]
    got = {r["doc_id"]: r["licences"] for r in find_licences(frame(spark, docs)).collect()}
    assert got == {1: ["MIT"], 2: ["Apache"], 3: ["GPL"], 4: ["CC-BY-NC"], 5: [], 6: [], 7: [], 8: []}


@pytest.mark.parametrize(("text", "want"), [
    ("Text.\nAll rights reserved.\nMore", [(1, "Proprietary")]),
    ("MIT License\n\nSome text", [(0, "MIT")]),
    ("// SPDX-License-Identifier: MIT OR Apache-2.0", [(0, "MIT"), (0, "Apache")]),
    ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License as published by\n"
     "the Free Software Foundation, either version 3 of the License, or\n(at your option) any later version.", [(0, "GPL")]),
    ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions\nare met:", [(0, "BSD")]),
    ("They read the MIT License\nin class and had no questions.", []),
])
def test_short_and_wrapped_notices(text, want):
    assert [(n["paragraph"], n["family"]) for n in paragraph_notices(text, train(), 0.6)] == want


def test_quality_on_documents_kept_out(spark):
    folder = data_dir("sf0.01")
    labels = read_table(spark, folder, "labels")
    scores = score_quality(read_table(spark, folder, "documents"), labels)
    hits = scores.where("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert hits > 0.95
    odd = score_quality(frame(spark, [(1, None), (1, None), (None, "x")]), labels.limit(0))
    assert [r["score"] for r in odd.collect()] == [0.5] * 3


@pytest.mark.parametrize("run", [
    near_duplicates, remove_repeats, find_licences,
    lambda d: find_leaks(d, d.selectExpr("doc_id as item_id", "text")),
    lambda d: score_quality(d, d.selectExpr("doc_id", "1 as quality")),
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(spark.createDataFrame([], DOCS)).count() == 0
