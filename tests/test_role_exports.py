"""Role rows exported as JSON, and landed roles joined to accounts whose ids are text."""

import json
from datetime import datetime

import pytest

from careroute.plans import jobs
from careroute.sources.records import ACCOUNT_TEXT_FIELDS
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents_hold_every_column(spark, folder):
    base = data_dir(folder)
    want = []
    for role, job in (("patient", jobs.patient_accounts_wide), ("councillor", jobs.councillor_accounts_wide)):
        for r in job(spark, base).collect():
            want.append((role, r["id"], json.dumps({k: v for k, v in r.asDict().items() if v is not None})))
    got = [(r["role"], r["id"], json.dumps(json.loads(r["document"]))) for r in jobs.rows_to_json(spark, base).collect()]
    assert want and sorted(got, key=repr) == sorted(want, key=repr)


def test_text_ids_match_and_the_last_landing_counts(spark, tmp_path):
    """The records are made up for the test."""

    def account(i, lat):
        where = {"address": "x", "location": {"lat": lat, "lng": 2.5}, "placeId": "p", "region": "R"}
        return dict.fromkeys(ACCOUNT_TEXT_FIELDS, "x") | {"id": i, "is_active": True, "address": where}

    landed = [
        ("account", 1, account("041", 1.5)), ("account", 3, account("41", 3.5)), ("account", 2, account(41, 2.5)),
        ("account", 1, account("acc-12", 1.5)), ("patient", 1, {"id": 5, "user_id": 7}), ("patient", 2, {"id": 5, "user_id": " 41 "}),
        ("patient", 1, {"id": 6, "user_id": None}), ("councillor", 1, {"id": 5, "user_id": 41}), ("councillor", 1, {"id": 8, "user_id": "acc-12"}),
    ]
    rows = [(k, c, "u", datetime(2024, 1, day), json.dumps(r)) for k, (c, day, r) in enumerate(landed)]
    schema = "landing_id long, collection string, page_url string, fetched_at timestamp, record string"
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/account_records.parquet")
    got = sorted(map(tuple, jobs.role_accounts_aliased(spark, str(tmp_path)).collect()))
    assert got == [("councillor", "41", "R", 3.5, 2.5, 5, 41), ("patient", "41", "R", 3.5, 2.5, 5, 41)]
