"""Copies of test items in other scripts, edited copies, and the alignment itself."""

import numpy as np
import pytest

from careroute.llm.decontamination import SeedIndex, alignment, find_leaks, tokens

DOCS = "doc_id long, text string, item_id string, score string"


def plain_alignment(item, passage):
    """Smith-Waterman by the book."""
    table = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (2 if a == b else -1), table[i - 1, j] - 1, table[i, j - 1] - 1)
    return table.max() / (2 * len(item))


def test_alignment_matches_a_plain_one():
    rng = np.random.default_rng(8)
    for _ in range(200):
        item, passage = rng.integers(0, 4, rng.integers(1, 12)), rng.integers(0, 4, rng.integers(0, 30))
        assert alignment(item, passage) == plain_alignment(item, passage)


def test_copies_in_scripts_without_blanks(spark):
    # Made-up test items and documents.
    item = "富士山の高さは三千七百七十六メートルで日本一高い山です。"
    other = "ภูเขาที่สูงที่สุดในประเทศไทยคือดอยอินทนนท์"
    docs = [(1, "まえがき。" + item + "あとがき。"), (2, "山は高いです。"), (3, "x " + other + " y"), (4, "富士山の高さは約三千七百七十六メートル、日本一高い山です。"), (5, "ประเทศไทย")]
    benchmark = spark.createDataFrame([(1, item), (2, other)], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["score"] for r in find_leaks(spark.createDataFrame([(*d, "clash", None) for d in docs], DOCS), benchmark).collect()}
    assert set(got) == {(1, 1), (3, 2), (4, 1)} and got[1, 1] == got[3, 2] == 1 > got[4, 1]


@pytest.mark.parametrize("words", [10**5, 10**9, 10**14])
def test_edited_copies_are_found_in_a_corpus_of_any_size(words):
    rng = np.random.default_rng(9)
    items = {i: [f"w{k}" for k in rng.integers(0, 3000, 40)] for i in range(50)}
    shares = {f"w{k}": words // 3000 for k in range(3000)}
    index = SeedIndex(items, shares, words, least=3, chance=0.01)
    for i, item in items.items():
        edited = [f"new{k}" if k % 5 == 4 else w for k, w in enumerate(item)]
        text = [f"w{k}" for k in rng.integers(0, 3000, 300)]
        found = index.matches(text + edited + text)
        assert found.pop(i) > 0.6 and all(score < 0.5 for score in found.values())
    assert tokens("Don't PANIC, 山x") == ["don", "t", "panic", "山", "x"]
