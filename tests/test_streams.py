"""Streaming jobs: several micro-batches, a stop and a restart, compared with batch jobs."""

import os

from pyspark.sql import functions as F

from careroute.operators import changelog as KV
from careroute.operators import routing as RT
from careroute.sources import records as REC
from careroute.sources.tables import stream_table
from careroute.streaming import requests as SR
from careroute.streaming import tables as ST
from tests.conftest import data_dir

BASE = data_dir("sf0.01")


def _parts(spark, name, order_col, n):
    """The table split into ``n`` slices in ``order_col`` order (the arrival order)."""
    df = spark.read.parquet(f"{BASE}/{name}.parquet").withColumn("_o", F.unix_micros(order_col))
    bounds = df.approxQuantile("_o", [i / n for i in range(1, n)], 0.0)
    edges = [None, *bounds, None]
    out = []
    for lo, hi in zip(edges, edges[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_o") > lo)
        if hi is not None:
            cond = cond & (F.col("_o") <= hi)
        out.append(df.where(cond).drop("_o"))
    return out


def _land(parts, folder, name):
    """Write slices as separate files of the table folder (one file per slice)."""
    for p in parts:
        p.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")


def _rows(df, cols=None):
    return sorted(tuple(r) for r in (df.select(*cols) if cols else df).collect())


def test_dedup_survives_restart(spark, scratch):
    parts = _parts(spark, "pair_requests", "received_at", 4)
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    _land(parts[:2], src, "pair_requests")
    SR.dedup_requests(stream_table(spark, src, "pair_requests", 1), out, ckpt)
    _land(parts[2:], src, "pair_requests")
    got = SR.dedup_requests(stream_table(spark, src, "pair_requests", 1), out, ckpt)
    ids = [r[0] for r in got.select("request_id").collect()]
    want = spark.read.parquet(f"{BASE}/pair_requests.parquet").dropDuplicates(["request_id"])
    assert len(ids) == len(set(ids)) == want.count()


def test_pair_routes_stream_equals_batch(spark, scratch):
    from careroute.plans import jobs

    parts = _parts(spark, "pair_requests", "received_at", 3)
    src = f"{scratch}/src"
    for t in ("accounts", "patients", "councillors", "route_responses"):
        spark.read.parquet(f"{BASE}/{t}.parquet").write.parquet(f"{src}/{t}.parquet")
    _land(parts[:1], src, "pair_requests")
    jobs.answer_stream_with(spark, src, f"{scratch}/dims1", f"{scratch}/out", f"{scratch}/ckpt")
    _land(parts[1:], src, "pair_requests")
    got = jobs.answer_stream_with(spark, src, f"{scratch}/dims2", f"{scratch}/out", f"{scratch}/ckpt")
    want = jobs.pair_routes(spark, BASE)
    assert _rows(got, RT.ANSWER_COLUMNS) == _rows(want, RT.ANSWER_COLUMNS)


def test_windowed_counts_only_miss_late_rows(spark, scratch):
    parts = _parts(spark, "pair_requests", "received_at", 5)
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    _land(parts[:3], src, "pair_requests")
    SR.count_windows(stream_table(spark, src, "pair_requests", 1), out, ckpt)
    _land(parts[3:], src, "pair_requests")
    emitted = SR.count_windows(stream_table(spark, src, "pair_requests", 1), out, ckpt)
    keys = [(r.councillor_id, r.window_start) for r in emitted.collect()]
    assert len(keys) == len(set(keys)), "a window was emitted twice"
    got = {(r.councillor_id, r.window_start): r.requests for r in emitted.unionByName(SR.open_windows(spark, ckpt)).collect()}
    reqs = spark.read.parquet(f"{BASE}/pair_requests.parquet").dropDuplicates(["request_id"])
    exact = reqs.groupBy("councillor_id", F.window("requested_at", "1 hour").start.alias("w")).count()
    want = {(r.councillor_id, r.w): r["count"] for r in exact.collect()}
    assert set(got) <= set(want)
    assert all(got[k] <= want[k] for k in got)
    missing = sum(want.values()) - sum(got.values())
    assert missing <= 0.05 * sum(want.values())


def test_kv_state_stream_equals_replay(spark, scratch):
    log = spark.read.parquet(f"{BASE}/kv_log.parquet")
    # Slices cut by a hash, so a key's commands arrive in several batches out of seq order.
    parts = [log.where(F.pmod(F.xxhash64("seq"), F.lit(3)) == i) for i in (2, 0, 1)]
    src, root, ckpt = f"{scratch}/src", f"{scratch}/store", f"{scratch}/ckpt"
    _land(parts[:2], src, "kv_log")
    ST.maintain_kv_state(stream_table(spark, src, "kv_log", 1), root, ckpt)
    _land(parts[2:], src, "kv_log")
    got = ST.maintain_kv_state(stream_table(spark, src, "kv_log", 1), root, ckpt)
    assert _rows(got) == _rows(KV.kv_replay_state(log))


def test_route_cache_stream_equals_batch(spark, scratch):
    rr = spark.read.parquet(f"{BASE}/route_responses.parquet")
    parts = [rr.where(F.pmod(F.xxhash64("response_id"), F.lit(3)) == i) for i in range(3)]
    src, root, ckpt = f"{scratch}/src", f"{scratch}/cache", f"{scratch}/ckpt"
    _land(parts[:2], src, "route_responses")
    ST.maintain_route_cache(stream_table(spark, src, "route_responses", 1), root, ckpt)
    _land(parts[2:], src, "route_responses")
    got = ST.maintain_route_cache(stream_table(spark, src, "route_responses", 1), root, ckpt)
    want = RT.latest_usable_per_leg(rr).drop("response_id")
    cols = ["from_lat", "from_lng", "to_lat", "to_lng", "distance", "travel_time_s", "fetched_at"]
    assert _rows(got, cols) == _rows(want, cols)


def test_account_stream_equals_batch(spark, scratch):
    recs = spark.read.parquet(f"{data_dir('odd')}/account_records.parquet")
    parts = [recs.where(F.pmod(F.col("landing_id"), F.lit(2)) == i) for i in range(2)]
    src, root, ckpt = f"{scratch}/src", f"{scratch}/tables", f"{scratch}/ckpt"
    _land(parts[:1], src, "account_records")
    ST.validate_account_stream(stream_table(spark, src, "account_records", 1), root, ckpt)
    _land(parts[1:], src, "account_records")
    valid, bad = ST.validate_account_stream(stream_table(spark, src, "account_records", 1), root, ckpt)
    batch = REC.validate_accounts(recs)
    assert _rows(REC.flat_accounts(valid)) == _rows(REC.flat_accounts(REC.typed_accounts(batch)))
    assert _rows(bad) == _rows(REC.quarantine(batch))
    assert os.path.isdir(f"{root}/valid")
