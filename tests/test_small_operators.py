"""Small operators on hand-built rows, including odd ones."""

import json

from careroute.operators import routing as RT
from careroute.operators.accounts_sql import CURRENT_ACCOUNTS_CTE
from careroute.operators.documents import key_json_documents, rows_to_json
from careroute.operators.lookups import role_location
from careroute.operators.roles import role_accounts_aliased
from careroute.operators.routing_sql import PAIR_ROUTE_RESPONSES_SQL
from careroute.plans import jobs
from tests.compare import duck
from tests.conftest import data_dir


def test_text_account_ids_join_integer_role_keys(spark):
    pts = spark.createDataFrame(
        [("41", "A", 1.0, 2.0), ("041", "B", 3.0, 4.0), ("abc", "C", 5.0, 6.0), (" 7 ", "D", 7.0, 8.0)],
        "account_id string, region string, lat double, lng double",
    )
    roles = spark.createDataFrame([(1, 41), (2, 7), (3, None)], "id bigint, user_id bigint")
    got = sorted((r.region, r.patient_id) for r in role_accounts_aliased(pts, roles, "patient").collect())
    assert got == [("A", 1), ("B", 1), ("D", 2)]


def test_role_location_needs_exactly_one_id(spark):
    located = spark.createDataFrame([(0, 1.5, 2.5), (41, 3.0, 4.0)], "id bigint, lat double, lng double")
    assert [tuple(r) for r in role_location(located, patient_id="41").collect()] == [(3.0, 4.0)]
    assert [tuple(r) for r in role_location(located, councillor_id=0).collect()] == [(1.5, 2.5)]
    for kwargs in ({}, {"patient_id": 1, "councillor_id": 2}):
        try:
            role_location(located, **kwargs)
        except ValueError:
            continue
        raise AssertionError("expected ValueError")


def test_rows_to_json_round_trip(spark):
    # Made-up rows: a quoted, non-ASCII region and a null column.
    df = spark.createDataFrame([(1, 'Ré "quoted"', None), (2, "Südfeld", 8.5)], "account_id bigint, region string, lat double")
    docs = rows_to_json(df)
    keyed = {r.field: json.loads(r.value) for r in key_json_documents(docs).collect()}
    assert keyed == {"1": {"account_id": 1, "region": 'Ré "quoted"'}, "2": {"account_id": 2, "region": "Südfeld", "lat": 8.5}}


def test_pair_route_responses_as_parsed_json(spark):
    base = data_dir("odd")
    got = {r.request_id: (r.status, r.response and json.loads(r.response)) for r in jobs.pair_route_responses(spark, base).collect()}
    want = {
        r[0]: (r[1], r[2] and json.loads(r[2]))
        for r in duck(base).execute(PAIR_ROUTE_RESPONSES_SQL).fetchall()
    }
    assert got == want


def test_status_order_is_complete():
    assert RT.STATUS_ORDER[-1] == "ok" and len(set(RT.STATUS_ORDER)) == 6
    assert "cur AS" in CURRENT_ACCOUNTS_CTE
