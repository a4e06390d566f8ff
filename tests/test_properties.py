"""Reports without a single exact answer, checked against brute force or stated bounds."""

import math
from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from careroute.functions.geo import haversine_m, leg_text
from careroute.functions.ordering import positions
from careroute.operators import changelog as KV
from careroute.plans import jobs
from tests.conftest import data_dir


def _rows(sql):
    return duckdb.sql(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_identity_groups_match_union_find(spark, folder):
    base = data_dir(folder)
    rows = _rows(f"SELECT id, email, national_identity FROM '{base}/accounts.parquet'")
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    first = {}
    for i, email, nid in rows:
        find(i)
        for tok in (("e", email.strip().lower()) if email is not None else None, ("n", nid) if nid is not None else None):
            if tok is None:
                continue
            if tok in first:
                union(first[tok], i)
            else:
                first[tok] = i
    groups = defaultdict(list)
    for i in parent:
        groups[find(i)].append(i)
    want = {i: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for i in g}
    got = {r.id: (r.group_id, r.group_size) for r in jobs.account_identity_groups(spark, base).collect()}
    assert got == want


def test_approx_distinct_patients_within_bounds(spark):
    base = data_dir("sf0.1")
    exact = dict(_rows(f"SELECT councillor_id, count(DISTINCT patient_id) FROM '{base}/pair_requests.parquet' GROUP BY 1"))
    got = {r[0]: r[1] for r in jobs.approx_distinct_patients_per_councillor(spark, base).collect()}
    assert set(got) == set(exact)
    errs = [abs(got[c] - n) / n for c, n in exact.items()]
    assert all(e <= 0.15 for e in errs)
    assert sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)
    assert all(got[c] == n for c, n in exact.items() if n <= 10)


def test_heavy_councillors_within_bounds(spark):
    base = data_dir("sf0.01")
    counts = dict(_rows(
        f"SELECT councillor_id, count(DISTINCT request_id) FROM '{base}/pair_requests.parquet' GROUP BY 1"
    ))
    n = _rows(f"SELECT count(DISTINCT request_id) FROM '{base}/pair_requests.parquet'")[0][0]
    got = {r[0]: r[1] for r in jobs.approx_heavy_councillors(spark, base).collect()}
    assert {c for c, k in counts.items() if k >= 0.01 * n} <= set(got)
    assert all(counts[c] >= 0.009 * n for c in got)
    assert all(abs(got[c] - counts[c]) <= 0.001 * n for c in got)


def test_quantiles_within_rank_tolerance(spark):
    base = data_dir("sf0.01")
    ok = jobs.pair_routes(spark, base).where("status = 'ok'")
    from careroute.functions.text import with_region_key

    times = defaultdict(list)
    for r in with_region_key(ok, "councillor_region").select("region_key", "travelTimeInSeconds").collect():
        times[r[0]].append(r[1])
    for r in jobs.approx_travel_time_quantiles(spark, base).collect():
        ts = sorted(times[r.region_key])
        assert r.requests == len(ts)
        for q, v in ((0.5, r.p50_travel_time_s), (0.9, r.p90_travel_time_s)):
            at_most = sum(t <= v for t in ts) / len(ts)
            below = sum(t < v for t in ts) / len(ts)
            assert v in ts and at_most >= q - 0.01 and below <= q + 0.01


def test_audit_sample(spark):
    base = data_dir("sf0.1")
    a = jobs.audit_sample_requests(spark, base)
    ids = [r.request_id for r in a.collect()]
    assert len(ids) == len(set(ids))
    assert sorted(ids) == sorted(r.request_id for r in jobs.audit_sample_requests(spark, base).collect())
    sizes = Counter(r.channel for r in a.collect())
    strata = dict(_rows(f"SELECT channel, count(DISTINCT request_id) FROM '{base}/pair_requests.parquet' GROUP BY 1"))
    for ch, n in strata.items():
        assert abs(sizes.get(ch, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1


def test_great_circle_edges(spark):
    df = spark.createDataFrame(
        [(10.0, 20.0, 10.0, 20.0), (0.0, 0.0, 0.0, 180.0), (45.0, 179.9, 45.0, -179.9), (None, 1.0, 2.0, 3.0)],
        "a double, b double, c double, d double",
    )
    got = [r[0] for r in df.select(haversine_m(*[F.col(c) for c in "abcd"])).collect()]
    assert got[0] == 0.0
    assert abs(got[1] - math.pi * 6371008.8) < 1e-3
    assert got[2] < 20000
    assert got[3] is None


def test_leg_text_is_fixed_point(spark):
    df = spark.createDataFrame([(0.0001, 1.0, -2.5, 3.0), (None, 1.0, 2.0, 3.0)], "a double, b double, c double, d double")
    got = [r[0] for r in df.select(leg_text(*[F.col(c) for c in "abcd"])).collect()]
    assert got == ["0.0001000000,1.0000000000:-2.5000000000,3.0000000000", None]


def _replay(log):
    """A plain dict replay of the commands, in seq order."""
    store = {}
    for seq, op, key, value in sorted(log):
        op = op.upper()
        if op == "DEL":
            store.pop(key, None)
        elif op == "SET":
            store[key] = value
        elif op == "INCR":
            store[key] = store.get(key, 0) + 1
        elif op == "RPUSH":
            store.setdefault(key, []).append(value)
    return store


LOG = [
    (1, "SET", "str:a", "one"), (2, "del", "str:a", None), (3, "Set", "str:a", "two"),
    (4, "INCR", "ctr:b", None), (5, "DEL", "ctr:b", None), (6, "incr", "ctr:b", None),
    (7, "RPUSH", "list:c", "x"), (8, "RPUSH", "list:c", ""), (9, "rpush", "list:c", None),
    (10, "RPUSH", "list:c", "x"), (11, "SET", "str:d", "gone"), (12, "DEL", "str:d", None),
    (13, "SET", "str:e", "  padded "), (14, "SET", "str:e", None),
]


def test_changelog_matches_dict_replay(spark):
    log = spark.createDataFrame(LOG, "seq bigint, op string, key string, value string")
    want = _replay(LOG)
    assert {r.key: r.value for r in KV.kv_latest(log).collect()} == {k: v for k, v in want.items() if k.startswith("str:")}
    assert {r.key: r.counter for r in KV.kv_counters(log).collect()} == {"ctr:b": 1}
    lists = defaultdict(dict)
    for r in KV.kv_lists(log).collect():
        lists[r.key][r.pos] = r.value
    assert {k: [v[i] for i in sorted(v)] for k, v in lists.items()} == {"list:c": ["x", "", None, "x"]}
    assert {r.key: r.value for r in KV.kv_get(log).collect()} == {"str:a": "two", "str:d": None, "str:e": None}


@pytest.mark.parametrize("start,stop,want", [(0, -1, [0, 1, 2, 3]), (-2, -1, [2, 3]), (5, 2, []), (-3, -1, [1, 2, 3])])
def test_list_ranges(spark, start, stop, want):
    log = spark.createDataFrame(LOG, "seq bigint, op string, key string, value string")
    got = sorted(r.pos for r in KV.kv_list_range(log, start, stop).collect())
    assert got == want


def test_positions_on_a_hot_key(spark):
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 97).cast("string")).alias("k"),
        (F.col("id") * 7919 % 20011).alias("o"),
    )
    got = {(r.k, r.o): r.pos for r in positions(df, ["k"], [F.col("o")], num_partitions=16).collect()}
    want = {}
    for k, os_ in _group(df.collect()).items():
        for i, o in enumerate(sorted(os_)):
            want[(k, o)] = i
    assert got == want


def _group(rows):
    g = defaultdict(list)
    for r in rows:
        g[r.k].append(r.o)
    return g
