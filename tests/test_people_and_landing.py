"""People behind several accounts, and the refresh from landed records to the store, in plain Python."""

import json

import pytest

from careroute.plans import jobs
from careroute.sources.tables import read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_role_rows_of_one_person_share_a_location(spark, folder):
    base = data_dir(folder)
    current = {r["id"]: r for r in jobs.latest_accounts(spark, base).collect()}
    person = {i: i for i in current} | {r["id"]: r["group_id"] for r in jobs.account_identity_groups(spark, base).collect()}
    members = {}
    for i, p in person.items():
        members.setdefault(p, []).append(current[i])
    want = {}
    for role, table in (("patient", "patients"), ("councillor", "councillors")):
        for r in read_table(spark, base, table).select("id", "user_id").collect():
            if r["user_id"] in person:
                own = members[person[r["user_id"]]]
                a = max(own, key=lambda a: (a["lat"] is not None and a["lng"] is not None, a["updated"], -a["id"]))
                want[role, r["id"]] = (r["user_id"], person[r["user_id"]], len(own), a["region"], a["lat"], a["lng"])
    got = jobs.merge_duplicate_people(spark, base).collect()
    assert len(got) == len(want) and {tuple(r[:2]): tuple(r[2:]) for r in got} == want


def test_landed_records_reach_the_store(spark, scratch):
    base = data_dir("odd")
    fetched = {r[0]: r[1] for r in read_table(spark, base, "account_records").select("landing_id", "fetched_at").collect()}

    def newest(rows):
        best = {}
        for r in rows:
            key = (r["collection"] if "collection" in r else "", r["id"])
            if key not in best or (fetched[r["landing_id"]], r["landing_id"]) > (fetched[best[key]["landing_id"]], best[key]["landing_id"]):
                best[key] = r
        return best.values()

    accounts = {a["id"]: a for a in newest(r.asDict() for r in jobs.ingest_account_records(spark, base).collect())}
    want = {(r["namespace"], r["field"]): json.loads(r["value"]) for r in read_table(spark, base, "hash_state").collect()}
    roles = newest(r.asDict() for r in jobs.ingest_role_records(spark, base).collect())
    for r in sorted(roles, key=lambda r: r["id"]):
        if a := accounts.get(r["user_id"]):
            doc = {"account_id": a["id"], "region": a["region"], "lat": a["lat"], "lng": a["lng"], "user_id": a["id"], "id": r["id"]}
            namespace = {"patient": "joined_table", "councillor": "joined_table_1"}[r["collection"]]
            want[namespace, str(a["id"])] = {k: v for k, v in doc.items() if v is not None}
    for _ in range(2):  # a rerun on the same landing changes nothing
        got = jobs.landing_to_store(spark, base, scratch).collect()
        assert len(got) == len(want) and {(r["namespace"], r["field"]): json.loads(r["value"]) for r in got} == want
