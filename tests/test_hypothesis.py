"""Randomized properties: change-log replay equals a dict replay; distance is symmetric;
answers keep one row per request; merging snapshots is idempotent."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from careroute.functions.geo import haversine_m
from careroute.operators import changelog as KV
from careroute.operators.accounts import merge_snapshots
from tests.conftest import data_dir

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

commands = st.lists(
    st.tuples(
        st.sampled_from(["SET", "set", "INCR", "Incr", "RPUSH", "rpush", "DEL", "del"]),
        st.integers(0, 3),
        st.one_of(st.none(), st.sampled_from(["", " a ", "b", "ü"])),
    ),
    min_size=1,
    max_size=40,
)


def _log(cmds):
    rows = []
    for seq, (op, k, v) in enumerate(cmds, start=1):
        kind = {"SET": "str:", "INCR": "ctr:", "RPUSH": "list:", "DEL": ["str:", "ctr:", "list:"][k % 3]}[op.upper()]
        value = None if op.upper() in ("INCR", "DEL") else v
        rows.append((seq * 7 % 1009, op, f"{kind}{k}", value))
    return rows


def _replay(rows):
    store = {}
    for seq, op, key, value in sorted(rows):
        op = op.upper()
        if op == "DEL":
            store.pop(key, None)
        elif op == "SET":
            store[key] = ("string", value)
        elif op == "INCR":
            store[key] = ("counter", store.get(key, ("counter", 0))[1] + 1)
        else:
            store.setdefault(key, ("list", []))[1].append(value)
    return store


@SETTINGS
@given(commands)
def test_replay_matches_dict(spark, cmds):
    rows = _log(cmds)
    log = spark.createDataFrame(rows, "seq bigint, op string, key string, value string")
    want = _replay(rows)
    got = {}
    for r in KV.kv_replay_state(log).collect():
        val = {"string": r.string_value, "counter": r.counter, "list": r.items}[r.kind]
        got[r.key] = (r.kind, list(val) if r.kind == "list" else val)
    assert got == want


@SETTINGS
@given(st.lists(st.tuples(st.floats(-90, 90), st.floats(-180, 180), st.floats(-90, 90), st.floats(-180, 180)), min_size=1, max_size=20))
def test_great_circle_is_symmetric(spark, pts):
    df = spark.createDataFrame(pts, "a double, b double, c double, d double")
    r = df.select(
        haversine_m(F.col("a"), F.col("b"), F.col("c"), F.col("d")).alias("x"),
        haversine_m(F.col("c"), F.col("d"), F.col("a"), F.col("b")).alias("y"),
    ).collect()
    for x, y in r:
        assert not math.isnan(x) and abs(x - y) <= 1e-6 * max(1.0, x) and 0 <= x <= math.pi * 6371008.8 + 1e-6


@SETTINGS
@given(st.integers(2, 5), st.integers(0, 10_000))
def test_merge_split_does_not_matter(spark, parts, seed):
    from careroute.operators.accounts import snapshot_rows

    acc = snapshot_rows(spark.read.parquet(f"{data_dir('sf0.001')}/accounts.parquet"))
    h = F.pmod(F.xxhash64("id", "updated", "email", F.lit(seed)), F.lit(parts))
    target = None
    for i in range(parts):
        target = merge_snapshots(target, acc.where(h == i))
    whole = merge_snapshots(None, acc)
    assert sorted(target.collect()) == sorted(whole.collect()) == sorted(merge_snapshots(whole, acc).collect())


def test_answers_keep_one_row_per_request(spark):
    from careroute.plans import jobs

    base = data_dir("odd")
    out = jobs.pair_routes(spark, base)
    n = spark.read.parquet(f"{base}/pair_requests.parquet").select("request_id").distinct().count()
    assert out.count() == n == out.select("request_id").distinct().count()
