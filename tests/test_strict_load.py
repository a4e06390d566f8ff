"""Loading accounts all or nothing, against a plain-Python check of the same rules."""

import collections
import json

import duckdb
import pytest

from careroute.plans import jobs
from careroute.sinks.versioned import read_latest
from careroute.sources.strict_load import SchemaMismatch, load_all_or_nothing
from tests.conftest import data_dir

TEXTS = ("created", "updated", "email", "password", "first_name", "last_name", "gender", "phone_number", "national_identity", "role")
NUMBER, WHOLE = (int, float), (int, str)


def problems(text):
    """(path, problem) of one record."""
    try:
        record = json.loads(text)
    except ValueError:
        record = None
    if not isinstance(record, dict):
        return [("$", "not_object")]
    wanted = {"id": WHOLE, "is_active": bool, "address": dict} | {f: str for f in TEXTS}
    inner = {"address.address": str, "address.placeId": str, "address.region": str, "address.location": dict}
    points = {"address.location.lat": NUMBER, "address.location.lng": NUMBER}
    address = record.get("address")
    location = address.get("location") if isinstance(address, dict) else None
    out = []
    for part, kinds in ((record, wanted), (address, inner), (location, points)):
        for path, kind in kinds.items() if isinstance(part, dict) else ():
            value = part.get(path.split(".")[-1])
            if value is None:
                out.append((path, "missing"))
            elif not isinstance(value, kind) or isinstance(value, bool) != (kind is bool):
                out.append((path, "wrong_type"))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_problems_are_counted(spark, folder, scratch):
    base = data_dir(folder)
    counts, first = collections.Counter(), {}
    rows = duckdb.sql(f"SELECT landing_id, record FROM '{base}/account_records.parquet' WHERE collection = 'account' ORDER BY landing_id").fetchall()
    for landing, record in rows:
        for p in problems(record):
            counts[p] += 1
            first.setdefault(p, landing)
    got = jobs.ingest_all_or_nothing(spark, base, f"{scratch}/accounts").collect()
    assert {(r["path"], r["problem"]): (r["records"], r["first_landing_id"]) for r in got} == {p: (n, first[p]) for p, n in counts.items()}
    assert counts and read_latest(spark, f"{scratch}/accounts") is None


def record(**changes):
    # A made-up account; the password is invented for this test.
    right = {f: "x" for f in TEXTS} | {"password": "made-up-secret", "id": 5, "is_active": True}
    right["address"] = {"address": "s", "placeId": "p", "region": "r", "location": {"lat": 1, "lng": 2.5}}
    return json.dumps(right | changes)


def test_right_accounts_are_loaded(spark, scratch):
    rows = [(1, "account", record()), (2, "account", record(id="7", extra=[1])), (3, "patient", "junk")]
    records = spark.createDataFrame(rows, "landing_id long, collection string, record string")
    got = load_all_or_nothing(records, scratch).orderBy("landing_id").collect()
    assert [tuple(r) for r in got] == [(1, "5", "r", 1.0, 2.5, True), (2, "7", "r", 1.0, 2.5, True)]


def test_one_bad_account_stops_the_load(spark, scratch):
    rows = [(1, "account", record()), (2, "account", record(email=None, id=True)), (3, "account", record() + "] <html>")]
    records = spark.createDataFrame(rows, "landing_id long, collection string, record string")
    with pytest.raises(SchemaMismatch) as stopped:
        load_all_or_nothing(records, scratch)
    assert [tuple(r) for r in stopped.value.counts] == [("$", "not_object", 1, 3), ("email", "missing", 1, 2), ("id", "wrong_type", 1, 2)]
    assert "made-up-secret" not in str(stopped.value) and read_latest(spark, scratch) is None
