"""The version that held at a time, against a plain search, with one very busy key."""

import bisect
import time

import numpy as np
from pyspark.sql import functions as F

from careroute.functions.ordering import as_of


def test_each_row_meets_the_version_of_its_time(spark):
    rng = np.random.default_rng(6)
    versions = sorted({(int(k) if k else None, float(k % 3), int(t)) for k, t in zip(rng.integers(0, 5, 300), rng.integers(0, 400, 300))}, key=str)
    asked = [(i, int(k) if k else None, float(k % 3), int(t)) for i, (k, t) in enumerate(zip(rng.integers(0, 7, 500), rng.integers(-5, 420, 500)))]
    old = spark.createDataFrame(versions, "k long, part double, since long").withColumn("note", F.concat_ws("@", "k", "since"))
    got = as_of(spark.createDataFrame(asked, "i long, k long, part double, t long"), old, ["k", "part"], "t", "since", num_partitions=9).collect()
    assert len(got) == len(asked)
    for r in got:
        times = sorted(t for k, _, t in versions if k == r["k"])
        place = bisect.bisect_right(times, r["t"])
        want = (times[place - 1], f"{r['k']}@{times[place - 1]}") if place and r["k"] is not None else None
        assert (r["version"] and (r["version"]["since"], r["version"]["note"])) == want


def test_a_busy_key_takes_linear_work(spark):
    n = 100_000
    versions = spark.range(n).select(F.lit(1).alias("k"), (F.col("id") * 2).alias("since"))
    asked = spark.range(n).select(F.lit(1).alias("k"), (F.col("id") * 2 + 1).alias("t"))
    began = time.time()
    got = as_of(asked, versions, ["k"], "t", "since").where("version.since = t - 1").count()
    assert got == n and time.time() - began < 60


def test_only_busy_keys_are_dealt_out_by_range(spark, monkeypatch):
    frame, dealt = type(spark.range(0)), []
    by_range = frame.repartitionByRange
    monkeypatch.setattr(frame, "repartitionByRange", lambda self, *a: dealt.append(self.select("_key0").distinct().collect()) or by_range(self, *a))
    versions = spark.range(100).select((F.col("id") % 50).alias("k"), F.col("id").alias("since"))
    asked = spark.range(1000).select(F.when(F.col("id") % 4 == 0, 7).when(F.col("id") % 4 > 1, F.col("id") % 60).alias("k"), (F.col("id") + 100).alias("t"))
    got = as_of(asked, versions, ["k"], "t", "since", num_partitions=4).collect()
    assert [[r[0] for r in keys] for keys in dealt] == [[7]]
    assert len(got) == 1000 and all((r["version"] and r["version"]["since"]) == (r["k"] + 50 if r["k"] is not None and r["k"] < 50 else None) for r in got)
