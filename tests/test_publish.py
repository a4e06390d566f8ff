"""Publishing documents to the keyed store: content, kept fields, reruns, change sets."""

import json

from pyspark.sql import functions as F

from careroute.operators.documents import PATIENT_HASH, change_set, location_documents
from careroute.operators.accounts_sql import LOCATION_DOCUMENTS_SQL
from careroute.plans import jobs
from careroute.sinks import hash_store
from careroute.sinks.snapshot import read_snapshot, write_snapshot
from tests.compare import duck
from tests.conftest import data_dir


def _canon(text):
    o = json.loads(text)
    return json.dumps({k: v for k, v in o.items() if v is not None}, sort_keys=True)


def _expected_docs(base, namespace):
    rows = duck(base).execute(LOCATION_DOCUMENTS_SQL).fetchall()
    return {f: _canon(v) for ns, f, v in rows if ns == namespace}


def test_published_state(spark):
    base = data_dir("odd")
    state = {r.field: r.value for r in jobs.publish_patient_locations(spark, base).collect()}
    want = _expected_docs(base, PATIENT_HASH)
    old = duck(base).execute(
        "SELECT field, any_value(value) FROM hash_state WHERE namespace = 'joined_table' GROUP BY field"
    ).fetchall()
    for f, v in old:
        want.setdefault(f, json.dumps(json.loads(v), sort_keys=True))
    assert {f: json.dumps(json.loads(v), sort_keys=True) for f, v in state.items()} == {
        f: json.dumps(json.loads(v), sort_keys=True) for f, v in want.items()
    }


def test_publish_twice_changes_nothing(spark, scratch):
    base = data_dir("sf0.001")
    accounts = spark.read.parquet(f"{base}/accounts.parquet")
    patients = spark.read.parquet(f"{base}/patients.parquet")
    hash_store.seed(spark, spark.read.parquet(f"{base}/hash_state.parquet"), scratch)
    docs = location_documents(patients, accounts)
    first = sorted(hash_store.publish(spark, docs, scratch, PATIENT_HASH).collect())
    second = sorted(hash_store.publish(spark, docs, scratch, PATIENT_HASH).collect())
    assert first == second


def test_later_publish_keeps_missing_keys(spark, scratch):
    docs = spark.createDataFrame([("1", '{"account_id":1}'), ("2", '{"account_id":2}')], "field string, value string")
    hash_store.publish(spark, docs, scratch, "h")
    out = hash_store.publish(spark, docs.where("field = '2'").withColumn("value", F.lit('{"account_id":2,"x":1}')), scratch, "h")
    got = {r.field: json.loads(r.value) for r in out.collect()}
    assert got == {"1": {"account_id": 1}, "2": {"account_id": 2, "x": 1}}


def test_change_set_kinds(spark):
    old = spark.createDataFrame(
        [("h", "1", '{"a": 1, "b": "\\u00e9"}', None), ("h", "2", '{"a":2}', None), ("h", "3", '{"a":3}', None)],
        "namespace string, field string, value string, written_at timestamp",
    )
    new = spark.createDataFrame(
        [("h", "1", '{"b":"é","a":1}'), ("h", "2", '{"a":5}'), ("h", "4", '{"a":4}')],
        "namespace string, field string, value string",
    )
    got = {r.field: r.change for r in change_set(new, old).collect()}
    assert got == {"1": "unchanged", "2": "changed", "3": "kept", "4": "added"}


def test_snapshot_replaces_whole(spark, scratch):
    a = spark.range(5)
    b = spark.range(100, 103)
    write_snapshot(a, scratch, "s")
    write_snapshot(b, scratch, "s")
    assert sorted(r.id for r in read_snapshot(spark, scratch, "s").collect()) == [100, 101, 102]


def test_merge_is_order_free_and_idempotent(spark):
    from careroute.operators.accounts import merge_snapshots, snapshot_rows

    acc = snapshot_rows(spark.read.parquet(f"{data_dir('odd')}/accounts.parquet"))
    h = F.xxhash64("id", "updated", "email")
    parts = [acc.where(F.pmod(h, F.lit(3)) == i) for i in range(3)]
    forward = merge_snapshots(merge_snapshots(merge_snapshots(None, parts[0]), parts[1]), parts[2])
    backward = merge_snapshots(merge_snapshots(merge_snapshots(None, parts[2]), parts[1]), parts[0])
    twice = merge_snapshots(forward, parts[1])
    assert sorted(forward.collect()) == sorted(backward.collect()) == sorted(twice.collect())
