"""Record landing checked against a plain-Python validation of the same rules."""

import json
import re

import duckdb
import pytest
from pyspark.sql import functions as F

from careroute.functions import json_fields as J
from careroute.plans import jobs
from careroute.sources import records as REC
from tests.conftest import data_dir

TEXT = ("created", "updated", "email", "password", "first_name", "last_name", "gender",
        "phone_number", "national_identity", "role")


def _int(x):
    return isinstance(x, int) and not isinstance(x, bool)


def _num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def expected_account(rec, strict=False):
    try:
        o = json.loads(rec)
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None
    i = o.get("id")
    if strict:
        if not (_int(i) or isinstance(i, str)):
            return None
    elif not (_int(i) or (isinstance(i, str) and re.fullmatch("[0-9]+", i) and int(i) < 2**63)):
        return None
    if not all(isinstance(o.get(f), str) for f in TEXT):
        return None
    a = o.get("is_active")
    if strict:
        if not isinstance(a, bool):
            return None
    elif not (isinstance(a, bool) or (isinstance(a, str) and a.lower() in ("true", "false"))):
        return None
    ad = o.get("address")
    loc = None
    if ad is None:
        if strict:
            return None
    else:
        if not isinstance(ad, dict) or not all(isinstance(ad.get(k), str) for k in ("address", "placeId", "region")):
            return None
        loc = ad.get("location")
        if loc is None:
            if strict:
                return None
        elif not (isinstance(loc, dict) and _num(loc.get("lat")) and _num(loc.get("lng"))):
            return None
    active = a if isinstance(a, bool) else a.lower() == "true"
    lat = float(loc["lat"]) if loc else None
    lng = float(loc["lng"]) if loc else None
    if strict:
        return (str(i), ad["region"], lat, lng, active)
    return (int(i), o["email"], ad and ad["address"], lat, lng, ad and ad["placeId"], ad and ad["region"], o["role"], active)


def _records(folder):
    path = f"{data_dir(folder)}/account_records.parquet"
    return duckdb.sql(f"SELECT landing_id, collection, record FROM '{path}'").fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_account_ingest_matches_python(spark, folder):
    want = {}
    for lid, coll, rec in _records(folder):
        if coll == "account":
            e = expected_account(rec)
            if e is not None:
                want[lid] = e
    got = {r[0]: tuple(r[1:]) for r in jobs.ingest_account_records(spark, data_dir(folder)).collect()}
    assert set(got) == set(want)
    for k in want:
        assert got[k] == want[k], k


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_strict_accounts_match_python(spark, folder):
    want = {}
    for lid, coll, rec in _records(folder):
        if coll == "account":
            e = expected_account(rec, strict=True)
            if e is not None:
                want[lid] = e
    got = {r[0]: tuple(r[1:]) for r in jobs.parse_accounts_strict(spark, data_dir(folder)).collect()}
    assert got == want


def test_valid_and_quarantined_cover_all_landed(spark):
    recs = spark.read.parquet(f"{data_dir('odd')}/account_records.parquet")
    v = REC.validate_accounts(recs)
    landed = recs.where("collection = 'account'").count()
    assert REC.typed_accounts(v).count() + REC.quarantine(v).count() == landed


def _kind(x):
    if x is None:
        return None
    if isinstance(x, bool):
        return "bool"
    if isinstance(x, int):
        return "int"
    if isinstance(x, float):
        return "float"
    if isinstance(x, str):
        return "str"
    return "other"


def test_role_schema_matches_python(spark):
    kinds = {}
    for lid, coll, rec in _records("odd"):
        if coll not in ("patient", "councillor"):
            continue
        try:
            o = json.loads(rec)
        except ValueError:
            continue
        if not isinstance(o, dict):
            continue
        for k, val in o.items():
            kinds.setdefault((coll, k), []).append(_kind(val))
    want = {}
    for key, ks in kinds.items():
        nn = [k for k in ks if k is not None]
        if not nn:
            t = "STRING"
        elif all(k == "int" for k in nn):
            t = "BIGINT"
        elif all(k in ("int", "float") for k in nn):
            t = "DOUBLE"
        elif all(k == "bool" for k in nn):
            t = "BOOLEAN"
        else:
            t = "STRING"
        want[key] = (t, len(nn))
    got = {(r.collection, r.field): (r.spark_type, r.present) for r in jobs.infer_role_schema(spark, data_dir("odd")).collect()}
    assert got == want


def test_role_ingest_matches_python(spark):
    want = {}
    for lid, coll, rec in _records("odd"):
        if coll not in ("patient", "councillor"):
            continue
        try:
            o = json.loads(rec)
        except ValueError:
            continue
        if not isinstance(o, dict) or not _int(o.get("id")):
            continue
        u = o.get("user_id")
        if _int(u):
            uid = u
        elif isinstance(u, str) and re.fullmatch("[0-9]+", u.strip()):
            uid = int(u.strip())
        else:
            uid = None
        created = o.get("created") if isinstance(o.get("created"), str) else None
        specialty = o.get("specialty") if isinstance(o.get("specialty"), str) else None
        want[lid] = (coll, o["id"], uid, created, specialty)
    got = {r[0]: tuple(r[1:]) for r in jobs.ingest_role_records(spark, data_dir("odd")).collect()}
    assert got == want


def test_text_after_a_value_makes_it_no_json(spark):
    # Made-up damaged records.
    bad = ['{"id": 1}] <html>', '{"id": 1} x', '{"id": 1}{"id": 2}', '{"id": 1},{"id": 2}', '{"id": 1},', '{"id": 1', "<html>", "", None]
    good = ['{"id": 1}', ' {"a": [1, {"b": "]"}]} ', "[1, 2]", "{}"]
    df = spark.createDataFrame([(t,) for t in bad + good], "t string")
    got = {r["t"]: r["whole"] for r in df.select("t", J.parse(F.col("t")).isNotNull().alias("whole")).collect()}
    assert got == {t: t in good for t in bad + good}
