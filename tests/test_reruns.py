"""Jobs that write: half-written versions, second runs, and inputs that once broke them."""

import json

import pytest
from pyspark.sql import functions as F

from careroute.functions import json_fields as J
from careroute.operators.accounts import account_identity_groups, latest_accounts
from careroute.operators.route_fetch import refresh_routes
from careroute.plans import jobs
from careroute.sinks.hash_store import canonical_json
from careroute.sinks.versioned import read_latest, versions, write_version
from careroute.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


def rows(df):
    return sorted(map(repr, df.collect()))


def test_long_identity_chain_is_one_group(spark):
    n = 1000  # made-up people; neighbours share an e-mail or an identity in turn
    people = [(i, f"e{(i + 1) // 2}", f"n{i // 2}") for i in range(n)]
    groups = account_identity_groups(spark.createDataFrame(people, "id long, email string, national_identity string"))
    assert groups.agg(F.count("id"), F.min("group_id"), F.max("group_id"), F.min("group_size")).first() == (n, 0, 0, n)


def test_half_written_version_is_passed_over(spark, scratch):
    write_version(spark.range(3), scratch)
    spark.range(9).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/v=00000002")
    assert read_latest(spark, scratch).count() == 3
    write_version(spark.range(5), scratch)
    assert versions(spark, scratch) == [1, 3] and read_latest(spark, scratch).count() == 5


@pytest.mark.parametrize("job", [jobs.publish_patient_locations, jobs.merge_account_snapshots, jobs.snapshot_councillor_locations])
def test_second_run_changes_nothing(spark, base, scratch, job):
    assert rows(job(spark, base, scratch)) == rows(job(spark, base, scratch))


def test_stream_resumes_in_its_folder(spark, base, scratch):
    first = jobs.route_cache_stream(spark, base, scratch)
    done = versions(spark, f"{scratch}/cache")
    assert rows(first) == rows(jobs.route_cache_stream(spark, base, scratch))
    assert versions(spark, f"{scratch}/cache") == done


def test_answers_are_written_to_a_table(spark, base, scratch):
    answers = jobs.pair_routes(spark, base, scratch)
    assert rows(answers) == rows(read_latest(spark, scratch))
    assert answers.count() == read_table(spark, base, "pair_requests").select("request_id").distinct().count()


def test_text_after_a_json_value_is_no_json(spark):
    texts = [('{"id": 1}', True), ('{"id": 1} <html></html>', False), ('{"id": 1} {"id": 2}', False), ("", False), (None, False)]
    got = spark.createDataFrame(texts, "t string, ok boolean").select("ok", J.is_object(J.parse(F.col("t"))).alias("is"))
    assert all(r["ok"] == r["is"] for r in got.collect())


def test_equal_numbers_make_equal_documents(spark):
    pairs = [('{"a": 0.0001, "b": 25.0}', '{"b":25,"a":1.0E-4}', True), ('{"a": 1}', '{"a": "1x"}', False), ('{"a": null}', '{"a": null}', True)]
    df = spark.createDataFrame(pairs, "x string, y string, same boolean")
    got = df.select("same", (canonical_json(F.col("x")) == canonical_json(F.col("y"))).alias("is")).collect()
    assert all(r["same"] == r["is"] for r in got)


def test_versions_differ_by_where_nulls_stand(spark, base):
    one = read_table(spark, base, "accounts").limit(1)
    a = one.withColumns({"gender": F.lit("x"), "phone_number": F.lit(None).cast("string")})
    b = one.withColumns({"gender": F.lit(None).cast("string"), "phone_number": F.lit("x")})
    assert latest_accounts(a.unionByName(b)).first()["versions"] == 2


def landed(spark, scratch, records):
    """A folder with made-up landed records (collection, JSON text)."""
    shape = "landing_id long, collection string, page_url string, fetched_at timestamp, record string"
    table = [(k, c, "page", None, r) for k, (c, r) in enumerate(records)]
    spark.createDataFrame(table, shape).write.parquet(f"{scratch}/in/account_records.parquet")
    return f"{scratch}/in"


def test_no_valid_record_gives_an_empty_table(spark, scratch):
    folder = landed(spark, scratch, [("account", "<html>"), ("account", '{"id": "x"}')])
    assert jobs.ingest_account_records(spark, folder).count() == 0
    assert jobs.parse_accounts_strict(spark, folder).count() == 0


def test_role_fields_that_differ_in_case_are_kept(spark, scratch):
    texts = [{"id": 1, "Note": "a"}, {"id": 2, "note": "b"}, {"id": "bad", "other": 1}]
    folder = landed(spark, scratch, [("patient", json.dumps(t)) for t in texts])
    for _ in range(2):  # a second run in the same folder replaces the first one's tables
        assert jobs.ingest_role_records(spark, folder, f"{scratch}/out").count() == 2
    table = read_latest(spark, f"{scratch}/out/patient")
    assert table.columns == ["landing_id", "Note", "id", "note_2"]
    assert [tuple(r) for r in table.orderBy("id").collect()] == [(0, "a", 1, None), (1, None, 2, "b")]


def test_fetched_routes_are_kept_and_not_asked_again(spark, base, scratch):
    body = json.dumps({"routes": [{"summary": {"lengthInMeters": 5, "travelTimeInSeconds": 7}}]})
    stored = read_table(spark, base, "route_responses")
    first = refresh_routes(stored, scratch, fetch=lambda leg: (200, body))
    n = first.count()
    assert n and refresh_routes(stored, scratch, fetch=lambda leg: (200, body)).count() == 0
    assert read_latest(spark, scratch).count() == n


def test_every_located_role_row_has_a_document(spark, base):
    accounts = {r["id"]: r for r in jobs.latest_accounts(spark, base).collect()}
    want = {}
    for name, table in (("joined_table", "patients"), ("joined_table_1", "councillors")):
        for r in read_table(spark, base, table).collect():
            if a := accounts.get(r["user_id"]):
                doc = {"account_id": a["id"], "region": a["region"], "lat": a["lat"], "lng": a["lng"], "user_id": a["id"], "id": r["id"]}
                want[name, r["id"]] = (a["id"], {k: v for k, v in doc.items() if v is not None})
    got = jobs.key_json_documents(spark, base).collect()
    assert len(got) == len(want)
    assert {(r["namespace"], r["id"]): (r["account_id"], json.loads(r["document"])) for r in got} == want


def test_answered_legs_are_not_asked_for_again(spark, tmp_path):
    root = str(tmp_path)

    def run():
        return {tuple(r[:4]): r for r in jobs.route_fetch_for_requests(spark, data_dir("sf0.001"), root).collect()}

    first, second = run(), run()
    answered = {leg for leg, r in first.items() if r["answerable"]}
    assert answered and set(second) == set(first) - answered
    total = spark.read.parquet(f"{root}/totals/v=00000001").first()["requests_answerable"]
    assert total == sum(first[leg]["requests"] for leg in answered)
    served = spark.read.parquet(f"{root}/served/v=00000001")
    assert served.select("request_id").distinct().count() == sum(r["requests"] for r in first.values())
