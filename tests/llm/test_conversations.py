"""The prefix trie against a plain one in memory, over made-up conversations."""

import collections
import hashlib

import numpy as np
import pytest

from careroute.llm.conversations import digests_of_ends, prefix_trie

TURNS = "conv_id long, turn long, role string, text string, node string, x long"


def plain_trie(conversations):
    """All nodes as (conv_id, depth, parent, convs, children, leaves, saved, digest of ends)."""
    members = collections.defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[tuple(conversations[c][:d])].append(c)
    children = collections.Counter(k[:-1] for k in members if k)
    leaves, saved = collections.Counter(), collections.Counter()
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += children[k] == 0
            saved[k[:d]] += (len(m) - 1) * len(k[-1][1]) if k else 0
    return {
        (m[0], len(k), members[k[:-1]][0] if k else None, len(m), children[k], leaves[k], saved[k],
         hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(k)).encode()).hexdigest())
        for k, m in members.items()
    }


def found(trie):
    digests = {tuple(r["node"]): r["digest"] for r in digests_of_ends(trie.ends).collect()}
    nothing = hashlib.sha256(b"").hexdigest()
    rows = trie.nodes.collect()
    out = {
        (r["conv_id"], r["depth"], r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_chars"], digests.get(tuple(r["node"]), nothing))
        for r in rows
    }
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("block_turns", [1, 2, 4])
def test_trie_matches_a_plain_one(spark, block_turns):
    rng = np.random.default_rng(block_turns)
    # Made-up chats from few phrases, so that openings are shared, one of them by a third of all.
    conversations = {c: [("user" if t % 2 == 0 else "tool", "ab"[rng.integers(2)] * int(rng.integers(1, 3))) for t in range(rng.integers(0, 9))] for c in range(60)}
    conversations |= {c: conversations[7] for c in range(100, 130)}
    conversations[200] = [("user", f"turn {k}") for k in range(90)]
    rows = [(c, t, role, text, "clash", 0) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    everyone = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame([rows[k] for k in rng.permutation(len(rows))], TURNS)
    assert found(prefix_trie(turns, everyone, block_turns)) == plain_trie(conversations)


def test_odd_turns(spark):
    # Null turns come first, nulls count as empty, and repeated rows are turns of their own.
    rows = [(1, 5, "user", "b"), (1, None, None, None), (1, 5, "user", "b"), (2, 0, "", ""), (2, 1, "user", "b"), (None, 0, "user", "lost")]
    turns = spark.createDataFrame([(*r, None, 0) for r in rows], TURNS)
    assert found(prefix_trie(turns)) == plain_trie({1: [("", ""), ("user", "b"), ("user", "b")], 2: [("", ""), ("user", "b")]})


def test_no_conversations(spark):
    trie = prefix_trie(spark.createDataFrame([], TURNS))
    assert trie.nodes.count() == trie.ends.count() == 0
