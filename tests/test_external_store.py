"""Writing to an external keyed store through a client of the caller's."""

import json
import os

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from careroute.plans import jobs
from careroute.sinks.external_store import parsed, sync_documents
from tests.compare import spark_rows
from tests.conftest import data_dir


class FakeStore:
    """Documents as files; every first call for a batch fails while ``flaky`` is set."""

    def __init__(self, root, flaky=False, broken=False):
        self.root, self.flaky, self.broken, self.failed = root, flaky, broken, set()

    def __call__(self):
        return self

    def path(self, namespace, field):
        return os.path.join(self.root, f"{namespace} {field}")

    def stumble(self, key):
        if self.broken or (self.flaky and key not in self.failed):
            self.failed.add(key)
            raise ConnectionError("made up for this test")

    def get_many(self, namespace, fields):
        self.stumble(("get", *fields))
        return {f: open(self.path(namespace, f)).read() for f in fields if os.path.exists(self.path(namespace, f))}

    def put_many(self, namespace, values):
        self.stumble(("put", *values))
        for field, value in values.items():
            with open(self.path(namespace, field), "w") as f:
                f.write(value)


def contents(root):
    return {name: json.load(open(os.path.join(root, name))) for name in os.listdir(root)}


def test_only_new_and_changed_documents_are_sent(spark, scratch):
    docs = [("a", str(k), json.dumps({"id": k, "lat": k / 2})) for k in range(50)] + [("b", "1", '{"x": 1.0}'), ("a", None, "{}")]
    df = spark.createDataFrame(docs, "namespace string, field string, value string").repartition(3)
    store = FakeStore(scratch, flaky=True)
    store.failed = {("put", "1")}
    open(store.path("b", "1"), "w").write('{ "x":1 }')
    open(store.path("a", "7"), "w").write("not json")
    open(store.path("a", "other"), "w").write("{}")
    sent = sync_documents(df, store, batch=7, wait=0.01)
    assert sorted(map(tuple, sent.collect())) == sorted(d for d in docs[:50])
    held = contents(scratch)
    assert len(held) == 52 and all(held[f"a {k}"] == {"id": k, "lat": k / 2} for k in range(50))
    assert sync_documents(df, store, wait=0.01, connections=1).count() == 0


def test_documents_of_one_file_are_dealt_to_all_tasks(spark, scratch):
    docs = [("a", str(k), "{}") for k in range(400)]
    df = spark.createDataFrame(docs, "namespace string, field string, value string").coalesce(1)
    calls = os.path.join(scratch, "calls")
    os.mkdir(calls)

    class Counted(FakeStore):
        def put_many(self, namespace, values):
            super().put_many(namespace, values)
            with open(os.path.join(calls, f"{TaskContext.get().partitionId()} {min(values)}"), "w") as f:
                f.write(" ".join(values))

    assert sync_documents(df, Counted(scratch), together=F.col("field").cast("int") % 40).count() == 400
    sent = [(name.split()[0], {int(f) % 40 for f in open(os.path.join(calls, name)).read().split()}) for name in os.listdir(calls)]
    assert len({task for task, _ in sent}) > 4
    assert sum(len(slots) for _, slots in sent) == 40


def test_a_lasting_failure_stops_the_job(spark, scratch):
    df = spark.createDataFrame([("a", "1", "{}")], "namespace string, field string, value string")
    with pytest.raises(Exception, match="made up for this test"):
        sync_documents(df, FakeStore(scratch, broken=True), tries=2, wait=0.01)


def test_location_documents_reach_the_store(spark, scratch):
    sent = jobs.sync_external_store(spark, data_dir("sf0.001"), FakeStore(scratch))
    assert sent.count() == len(os.listdir(scratch)) > 0
    changes = jobs.publish_change_set(spark, data_dir("sf0.001")).where("change != 'kept'").select("namespace", "field")
    assert spark_rows(sent.select("namespace", "field")) == spark_rows(changes)


def test_values_are_compared_by_meaning():
    assert parsed('{"a": 1.0, "b": "é"}') == parsed('{"b":"\\u00e9","a":1}')
    assert parsed("12345678901234567890.1") != parsed("12345678901234567890.2")
    assert parsed("true") != parsed("1") and parsed("x") != parsed("x") and parsed(None) != parsed(None)
