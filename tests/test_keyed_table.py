"""Keyed tables: what is read after a series of changes, and how much each change writes."""

import glob
import os

import numpy as np

from careroute.sinks import keyed_table
from careroute.sinks.keyed_table import read_keyed, write_changes
from careroute.sinks.versioned import versions

ROWS = "k long, part string, v long"


def contents(spark, root):
    return {(r["k"], r["part"]): r["v"] for r in read_keyed(spark, root, ["k", "part"]).collect()}


def test_changes_add_replace_and_remove(spark, scratch, monkeypatch):
    monkeypatch.setattr(keyed_table, "MERGE_AFTER", 3)
    rng, want = np.random.default_rng(2), {}
    assert read_keyed(spark, scratch, ["k", "part"]) is None
    for turn in range(9):
        keys = [(int(k), "ab"[k % 2]) for k in rng.choice(40, 12, replace=False)]
        put, gone = keys[:8], keys[8:]
        want |= {k: turn for k in put}
        want = {k: v for k, v in want.items() if k not in gone}
        removed = spark.createDataFrame(gone, "k long, part string") if turn % 2 else None
        if removed is None:
            want |= {k: -turn for k in gone}
            put, turn_of = keys, {k: -turn for k in gone}
        else:
            turn_of = {}
        write_changes(spark.createDataFrame([(*k, turn_of.get(k, turn)) for k in put], ROWS), scratch, ["k", "part"], removed)
        assert contents(spark, scratch) == want
    assert versions(spark, scratch)


def test_a_small_change_writes_little(spark, scratch):
    def written():
        return sum(os.path.getsize(f) for f in glob.glob(f"{scratch}/**/*.parquet", recursive=True))

    rows = spark.range(200_000).selectExpr("id as k", "'a' as part", "xxhash64(id) as v")
    write_changes(rows, scratch, ["k", "part"])
    whole = written()
    write_changes(rows.where("k % 100 = 0").selectExpr("k", "part", "v + 1 - 1 as v"), scratch, ["k", "part"])
    assert written() - whole < 0.05 * whole
    assert read_keyed(spark, scratch, ["k", "part"]).count() == 200_000


def test_a_cut_short_write_is_not_seen(spark, scratch):
    write_changes(spark.createDataFrame([(1, "a", 1)], ROWS), scratch, ["k", "part"])
    spark.createDataFrame([(1, "a", 2)], ROWS).write.parquet(half := f"{scratch}/changes/v=00000002")
    os.rename(f"{half}/_SUCCESS", f"{half}/_unfinished")
    assert contents(spark, scratch) == {(1, "a"): 1}
    write_changes(spark.createDataFrame([(2, "a", 3)], ROWS), scratch, ["k", "part"])
    assert contents(spark, scratch) == {(1, "a"): 1, (2, "a"): 3}
